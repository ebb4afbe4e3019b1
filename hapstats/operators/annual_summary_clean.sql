-- needs: annual_summaries
SELECT DISTINCT state_code || county_code || site_number AS aqs_sitecode, poc, parameter_code,
    parameter, sample_duration, method, year, units_of_measure, event_type, validity_indicator,
    valid_day_count, required_day_count, ninety_fifth_percentile, fiftieth_percentile,
    arithmetic_mean, standard_deviation
FROM annual_summaries
WHERE contains(source_file, 'annual') AND event_type IN ('Events Inclucded', 'No Events')

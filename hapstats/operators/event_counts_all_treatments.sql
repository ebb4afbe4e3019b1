-- needs: annual_summaries
WITH clean AS (
    SELECT DISTINCT state_code || county_code || site_number AS aqs_sitecode, poc, parameter_code,
        parameter, sample_duration, method, year, units_of_measure, event_type, validity_indicator,
        valid_day_count, required_day_count, ninety_fifth_percentile, fiftieth_percentile,
        arithmetic_mean, standard_deviation
    FROM annual_summaries
    WHERE contains(source_file, 'annual')
)
SELECT parameter_code, year,
    CASE WHEN count(*) FILTER (WHERE event_type = 'No Events') > 0
         THEN count(*) FILTER (WHERE event_type = 'No Events') END AS no_events,
    CASE WHEN count(*) FILTER (WHERE event_type = 'Events Included') > 0
         THEN count(*) FILTER (WHERE event_type = 'Events Included') END AS events_included,
    CASE WHEN count(*) FILTER (WHERE event_type = 'Events Excluded') > 0
         THEN count(*) FILTER (WHERE event_type = 'Events Excluded') END AS events_excluded,
    CASE WHEN count(*) FILTER (WHERE event_type = 'Concurred Events Excluded') > 0
         THEN count(*) FILTER (WHERE event_type = 'Concurred Events Excluded') END
        AS concurred_events_excluded,
    nullif(count(*) FILTER (WHERE coalesce(event_type NOT IN ('No Events', 'Events Included', 'Events Excluded',
        'Concurred Events Excluded'), true)), 0) AS other_treatments
FROM clean
GROUP BY parameter_code, year

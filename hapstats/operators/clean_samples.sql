-- needs: air_samples
SELECT DISTINCT
    state_code || county_code || site_number AS aqs_sitecode, poc, parameter_code, parameter,
    date_local, time_local, sample_duration, method_code, units_of_measure, detection_limit,
    sample_frequency, method_type, sample_measurement
FROM air_samples
WHERE contains(source_file, 'sample') AND NOT contains(source_file, 'annual')
  AND sample_measurement IS NOT NULL

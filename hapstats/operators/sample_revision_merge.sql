-- needs: air_samples
SELECT aqs_sitecode, parameter_code, poc, date_local, time_local, sample_duration, method_code,
    parameter, units_of_measure, detection_limit, sample_measurement, date_of_last_change,
    loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY aqs_sitecode, parameter_code, poc, date_local, time_local, sample_duration,
            method_code
        ORDER BY date_of_last_change DESC, loaded_at DESC, sample_measurement DESC NULLS LAST,
            detection_limit DESC NULLS LAST, parameter, units_of_measure) AS rn
    FROM (
        SELECT *, state_code || county_code || site_number AS aqs_sitecode
        FROM air_samples
        WHERE contains(source_file, 'sample') AND NOT contains(source_file, 'annual')
    ) s
) t
WHERE rn = 1

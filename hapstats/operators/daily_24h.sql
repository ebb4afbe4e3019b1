-- needs: clean_samples
SELECT aqs_sitecode, parameter_code, parameter, poc, date_local, sample_duration, method_code,
    units_of_measure,
    CASE WHEN sample_measurement <= 0 THEN detection_limit / 2 ELSE sample_measurement END AS avg,
    detection_limit AS avgMDL,
    CAST(1 AS BIGINT) AS count,
    CAST(CASE WHEN sample_measurement < detection_limit THEN 1
              WHEN sample_measurement >= detection_limit THEN 0 END AS BIGINT) AS nBelowMDL
FROM clean_samples
WHERE sample_duration = '24 HOUR'

-- needs: clean_samples
SELECT aqs_sitecode, parameter_code, parameter, poc, date_local, sample_duration, method_code,
    units_of_measure,
    CASE WHEN count(*) = count(sub) THEN avg(sub) END AS avg,
    avg(detection_limit) AS avgMDL,
    count(*) AS count,
    CAST(CASE WHEN count(*) = count(below) THEN sum(below) END AS BIGINT) AS nBelowMDL
FROM (
    SELECT *,
        CASE WHEN sample_measurement <= 0 THEN detection_limit / 2 ELSE sample_measurement END AS sub,
        CASE WHEN sample_measurement < detection_limit THEN 1
             WHEN sample_measurement >= detection_limit THEN 0 END AS below
    FROM clean_samples
    WHERE sample_duration IN ('1 HOUR', '3 HOURS', '8 HOUR', '12 HOUR', '15 MINUTE')
) s
GROUP BY aqs_sitecode, parameter_code, parameter, poc, date_local, sample_duration, method_code,
    units_of_measure
HAVING (sample_duration = '1 HOUR' AND count(*) >= 18)
    OR (sample_duration = '3 HOURS' AND count(*) >= 6)
    OR (sample_duration = '8 HOUR' AND count(*) = 3)
    OR (sample_duration = '12 HOUR' AND count(*) = 2)
    OR (sample_duration = '15 MINUTE' AND count(*) >= 72)

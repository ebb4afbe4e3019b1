-- needs: daily_tidy
WITH days AS (
    SELECT aqs_sitecode, parameter_code, parameter, method_code, poc, date_local, avg(concentration) AS v
    FROM daily_tidy WHERE concentration IS NOT NULL GROUP BY ALL)
SELECT a.aqs_sitecode, a.parameter_code, a.parameter, a.method_code, a.poc AS poc_a, b.poc AS poc_b,
    count(*) AS days, avg(a.v) AS mean_a, avg(b.v) AS mean_b,
    avg(100 * abs(a.v - b.v) / ((a.v + b.v) / 2)) FILTER (WHERE a.v + b.v > 0) AS mean_rel_diff
FROM days a JOIN days b USING (aqs_sitecode, parameter_code, parameter, method_code, date_local)
WHERE a.poc < b.poc
GROUP BY ALL

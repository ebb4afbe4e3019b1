-- needs: clean_samples, daily_tidy, quarter_tidy, annual_method
WITH sampled AS (
    SELECT aqs_sitecode, parameter_code, parameter, method_code, CAST(year(date_local) AS INTEGER) AS yr,
        count(*) AS samples
    FROM clean_samples
    GROUP BY ALL
), valid_days AS (
    SELECT aqs_sitecode, parameter_code, parameter, method_code, yr, count(*) AS days
    FROM daily_tidy
    GROUP BY ALL
), done AS (
    SELECT aqs_sitecode, parameter_code, parameter, method_code, yr,
        list(DISTINCT CAST(round((yr_qtr - yr) * 10) AS INTEGER)) AS quarters
    FROM quarter_tidy
    WHERE complete = 1
    GROUP BY ALL
), judged AS (
    SELECT s.*, coalesce(d.days, 0) AS days,
        list_filter([1, 2, 3, 4], lambda q: NOT list_contains(coalesce(c.quarters, []), q)) AS missing_quarters,
        m.yr_avg
    FROM sampled s
    LEFT JOIN valid_days d USING (aqs_sitecode, parameter_code, parameter, method_code, yr)
    LEFT JOIN done c USING (aqs_sitecode, parameter_code, parameter, method_code, yr)
    LEFT JOIN annual_method m USING (aqs_sitecode, parameter_code, parameter, method_code, yr)
)
SELECT * EXCLUDE (yr_avg),
    CASE WHEN days = 0 THEN 'no valid day'
         WHEN len(missing_quarters) = 4 THEN 'no complete quarter'
         WHEN len(missing_quarters) > 0 THEN 'missing quarter'
         WHEN yr_avg IS NULL THEN 'unknown mean'
         ELSE 'annual mean' END AS outcome
FROM judged

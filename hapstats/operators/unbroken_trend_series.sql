-- needs: trend_data
SELECT aqs_sitecode, parameter, method_code, minYr, maxYr, years, longest.n AS longest_run,
    longest.first_yr AS run_start, longest.last_yr AS run_end,
    list_filter(range(minYr, maxYr + 1), lambda y: NOT list_contains(held, y))::INTEGER[] AS missing_years
FROM (
    SELECT aqs_sitecode, parameter, method_code, minYr, maxYr, sum(n)::BIGINT AS years,
        max({'n': n, 'last_yr': last_yr, 'first_yr': first_yr}) AS longest, flatten(list(held)) AS held
    FROM (
        SELECT aqs_sitecode, parameter, method_code, minYr, maxYr, run, count(*) AS n,
            min(yr) AS first_yr, max(yr) AS last_yr, list(yr) AS held
        FROM (
            SELECT *, yr - row_number() OVER (PARTITION BY aqs_sitecode, parameter, method_code ORDER BY yr) AS run
            FROM (SELECT DISTINCT aqs_sitecode, parameter, method_code, minYr, maxYr, yr FROM trend_data)
        )
        GROUP BY ALL
    )
    GROUP BY ALL
)

-- needs: annual_poc_method, annual_summary_clean, ppbc_species
WITH own AS (
    SELECT aqs_sitecode, parameter_code, parameter, poc, yr,
        CASE WHEN count(*) = count(yr_avg) THEN avg(yr_avg) END AS own_avg, count(*) AS own_rows
    FROM annual_poc_method
    GROUP BY ALL
), converted AS (
    SELECT a.aqs_sitecode, a.parameter_code, a.parameter, a.poc, a.year AS yr,
        CASE WHEN a.units_of_measure IN ('Micrograms/cubic meter (25 C)', 'Micrograms/cubic meter (LC)')
                 THEN a.arithmetic_mean
             WHEN a.units_of_measure = 'Nanograms/cubic meter (25 C)' THEN a.arithmetic_mean / 1000
             WHEN a.units_of_measure = 'Parts per billion Carbon' AND p.carbonCount <> 0
                 THEN a.arithmetic_mean * p.MW / (p.carbonCount * 24.46)
        END AS mean
    FROM annual_summary_clean a
    LEFT JOIN ppbc_species p ON a.parameter = p.parameter AND a.parameter_code = p.parameter_code
), agency AS (
    SELECT aqs_sitecode, parameter_code, parameter, poc, yr,
        CASE WHEN count(*) = count(mean) THEN avg(mean) END AS agency_avg, count(*) AS agency_rows
    FROM converted
    GROUP BY ALL
)
SELECT aqs_sitecode, parameter_code, parameter, poc, yr,
    CASE WHEN agency_rows IS NULL THEN 'own only' WHEN own_rows IS NULL THEN 'agency only' ELSE 'both' END AS coverage,
    own_avg, agency_avg, coalesce(agency_rows, 0) AS agency_rows,
    CASE WHEN agency_avg <> 0 THEN own_avg / agency_avg END AS ratio
FROM own FULL JOIN agency USING (aqs_sitecode, parameter_code, parameter, poc, yr)

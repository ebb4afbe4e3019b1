-- needs: annual_risk
WITH site AS (
    SELECT aqs_sitecode, parameter, yr, avg(cancerRisk) AS siteRisk
    FROM annual_risk WHERE cancerRisk > 0 GROUP BY ALL
)
SELECT a.aqs_sitecode, a.parameter, a.yr, any_value(a.siteRisk) AS siteRisk, count(*) AS sites,
    1 + count(*) FILTER (round(b.siteRisk, 9) > round(a.siteRisk, 9)) AS national_rank,
    CASE WHEN count(*) > 1 THEN 100.0 * count(*) FILTER (round(b.siteRisk, 9) < round(a.siteRisk, 9)) / (count(*) - 1) END AS pct_lower,
    any_value(a.siteRisk) / median(b.siteRisk) AS times_median
FROM site a JOIN site b ON a.parameter = b.parameter AND a.yr = b.yr
GROUP BY a.aqs_sitecode, a.parameter, a.yr

-- needs: trend_count, trend_data
SELECT *, CASE WHEN slope IS NOT NULL
    THEN rank() OVER (PARTITION BY parameter ORDER BY round(slope, 9) ASC NULLS LAST) END AS improvement_rank
FROM (
    SELECT t.aqs_sitecode, t.parameter, t.method_code, t.minYr, t.maxYr, count(d.cancerRisk) AS points,
        CASE WHEN count(DISTINCT d.yr) FILTER (WHERE d.cancerRisk IS NOT NULL) > 1
             THEN regr_slope(d.cancerRisk, d.yr) END AS slope
    FROM trend_count t LEFT JOIN trend_data d USING (aqs_sitecode, parameter, method_code)
    GROUP BY ALL)

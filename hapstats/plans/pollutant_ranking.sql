-- needs: ranked_stats_2019, annual_risk
SELECT s.parameter, s.yr, s.rank_ord, s.countSites, s.medRisk, s.maxRisk, s.MDL_Category,
    r.aqs_sitecode, r.method_code, r.cancerRisk, r.pctBelowMDL,
    CASE WHEN r.pctBelowMDL < 50 THEN '<50% below MDL on avg'
         WHEN r.pctBelowMDL < 75 THEN 'Between 50 and 75% below MDL on avg'
         WHEN r.pctBelowMDL < 90 THEN 'Between 75 and 90% below MDL on avg'
         WHEN r.pctBelowMDL <= 100 THEN 'More than 90% below MDL on avg' END AS MDL_Category2
FROM ranked_stats_2019 s
JOIN annual_risk r ON r.parameter = s.parameter AND r.yr = s.yr

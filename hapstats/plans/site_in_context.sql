-- needs: annual_risk, site_risk
SELECT aqs_sitecode, parameter, method_code, yr, cancerRisk, pctBelowMDL,
    CASE WHEN pctBelowMDL < 50 THEN '<50% below MDL'
         WHEN pctBelowMDL < 75 THEN 'Between 50 and 75% below MDL'
         WHEN pctBelowMDL < 90 THEN 'Between 75 and 90% below MDL'
         WHEN pctBelowMDL <= 100 THEN 'More than 90% below MDL' END AS MDL_Category2
FROM annual_risk
WHERE yr = 2019 AND parameter IN (SELECT parameter FROM site_risk)

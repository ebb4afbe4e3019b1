-- needs: annual_risk
SELECT aqs_sitecode, parameter_code, parameter, method_code, yr, yr_avg, pctBelowMDL, cancer_URE,
    carcinogen, cancerRisk, hazard
FROM annual_risk
WHERE yr = CAST('2019' AS INTEGER)

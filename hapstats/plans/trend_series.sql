-- needs: trend_data
SELECT aqs_sitecode, parameter, method_code, count, minYr, maxYr, trendLength, parameter_code, yr,
    yr_avg, pctBelowMDL, cancer_URE, carcinogen, cancerRisk, hazard, MDL_type, MDL_type_ord
FROM trend_data
WHERE parameter = 'Benzene'

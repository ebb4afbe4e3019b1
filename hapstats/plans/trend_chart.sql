-- needs: trend_series, trend_top5_sites
SELECT s.aqs_sitecode, s.method_code, s.yr, s.cancerRisk, s.MDL_type,
    s.aqs_sitecode IN (SELECT aqs_sitecode FROM trend_top5_sites) AS highlight
FROM trend_series s
WHERE s.yr BETWEEN 2000 AND 2020 AND s.cancerRisk > 0

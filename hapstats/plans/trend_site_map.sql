-- needs: trend_series, site_category
SELECT s.aqs_sitecode, c.latitude, c.longitude, c.local_site_name, c.trendCounts, c.countParams,
    c.sumRisk, c.category
FROM (SELECT DISTINCT aqs_sitecode FROM trend_series) s
LEFT JOIN site_category c ON c.aqs_sitecode = s.aqs_sitecode

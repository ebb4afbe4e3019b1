-- needs: year_risk, site_list
SELECT DISTINCT y.aqs_sitecode, s.latitude, s.longitude, s.local_site_name AS site_name
FROM year_risk y
LEFT JOIN site_list s ON s.aqs_sitecode = y.aqs_sitecode

-- needs: trend_data, site_category
WITH selection AS (
    SELECT * FROM trend_data WHERE parameter = '1,4-Dichlorobenzene' AND method_code IN ('150', '176')
), top AS (
    SELECT aqs_sitecode
    FROM selection
    GROUP BY aqs_sitecode
    HAVING count(*) = count(cancerRisk)
    ORDER BY max(cancerRisk) DESC, aqs_sitecode
    LIMIT 5
)
SELECT s.aqs_sitecode, s.method_code, s.yr, s.cancerRisk, s.MDL_type,
    coalesce(s.yr BETWEEN 2000 AND 2020 AND s.cancerRisk > 0, false) AS drawn,
    s.aqs_sitecode IN (SELECT aqs_sitecode FROM top) AS highlight,
    c.latitude, c.longitude, c.local_site_name, c.category
FROM selection s
LEFT JOIN site_category c ON s.aqs_sitecode = c.aqs_sitecode

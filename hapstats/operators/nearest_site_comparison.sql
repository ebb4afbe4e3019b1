-- needs: annual_risk
WITH places AS (
    SELECT state_code || county_code || site_number AS aqs_sitecode, 0 AS source, latitude, longitude FROM monitor_sites
    UNION ALL
    SELECT DISTINCT state_code || county_code || site_number, 1, latitude, longitude FROM air_samples
), position AS (
    SELECT aqs_sitecode, latitude, longitude FROM places WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY aqs_sitecode ORDER BY source, latitude DESC, longitude DESC) = 1
), site AS (
    SELECT aqs_sitecode, parameter, yr, avg(cancerRisk) AS siteRisk FROM annual_risk WHERE cancerRisk > 0 GROUP BY ALL
), placed AS (
    SELECT * FROM site JOIN position USING (aqs_sitecode)
), pairs AS (
    SELECT a.aqs_sitecode, a.parameter, a.yr, b.aqs_sitecode AS nearest_site, b.siteRisk AS nearest_risk,
        2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM placed a JOIN placed b ON a.parameter = b.parameter AND a.yr = b.yr AND a.aqs_sitecode <> b.aqs_sitecode
), nearest AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY aqs_sitecode, parameter, yr ORDER BY round(distance_km, 3), nearest_site) = 1
)
SELECT aqs_sitecode, parameter, yr, siteRisk, nearest_site, distance_km, nearest_risk, siteRisk / nearest_risk AS ratio
FROM site LEFT JOIN nearest USING (aqs_sitecode, parameter, yr)

-- needs: species_sites_2019, site_category
SELECT s.aqs_sitecode, s.yr, s.countParams_x, c.latitude, c.longitude, c.local_site_name,
    c.trendCounts, c.countParams AS countParams_y, c.sumRisk, c.category
FROM species_sites_2019 s
LEFT JOIN site_category c ON c.aqs_sitecode = s.aqs_sitecode

-- needs: annual_risk, sites_with_all_species
SELECT r.aqs_sitecode, r.yr, r.parameter, r.method_code, r.cancerRisk, r.pctBelowMDL,
    s.countParams_x, s.category
FROM annual_risk r
JOIN sites_with_all_species s ON s.aqs_sitecode = r.aqs_sitecode AND s.yr = r.yr
WHERE r.yr = 2019 AND r.parameter IN ('Benzene', 'Formaldehyde', '1,3-Butadiene')

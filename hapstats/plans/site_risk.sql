-- needs: annual_risk, busiest_site_2019
SELECT r.parameter, r.aqs_sitecode, r.method_code, r.cancer_URE,
    round_even(r.cancerRisk, 1) AS cancerRisk, round_even(r.pctBelowMDL, 1) AS pct_below_mdl
FROM annual_risk r
JOIN busiest_site_2019 b ON b.aqs_sitecode = r.aqs_sitecode
WHERE r.yr = 2019 AND r.cancerRisk > 0

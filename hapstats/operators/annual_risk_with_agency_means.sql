-- needs: annual_mean_reconciliation, parameter_risk
SELECT r.aqs_sitecode, r.parameter_code, r.parameter, r.poc, r.yr,
    CASE WHEN r.own_avg IS NOT NULL THEN 'samples' ELSE 'agency' END AS source,
    coalesce(r.own_avg, r.agency_avg) AS best_avg, p.cancer_URE, p.hazard_ug,
    CASE WHEN p.carcinogen <> 0 THEN 1000000.0 * coalesce(r.own_avg, r.agency_avg) * p.cancer_URE END AS cancerRisk,
    CASE WHEN p.hazard_ug <> 0 THEN coalesce(r.own_avg, r.agency_avg) / p.hazard_ug END AS hazard
FROM annual_mean_reconciliation r
LEFT JOIN parameter_risk p ON p.parameter = r.parameter AND p.parameter_code = r.parameter_code
WHERE coalesce(r.own_avg, r.agency_avg) IS NOT NULL

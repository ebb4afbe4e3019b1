-- needs: annual_risk
WITH r AS (
    SELECT aqs_sitecode, yr, parameter, method_code, cancer_URE,
        round_even(cancerRisk, 1) AS cancerRisk, round_even(pctBelowMDL, 1) AS pct_below_mdl
    FROM annual_risk
    WHERE cancerRisk > 0
)
SELECT aqs_sitecode, yr,
    CAST(row_number() OVER (PARTITION BY aqs_sitecode, yr
        ORDER BY cancerRisk DESC, parameter, method_code, cancer_URE) AS INTEGER) AS rank,
    parameter, method_code, cancer_URE, cancerRisk, pct_below_mdl
FROM r

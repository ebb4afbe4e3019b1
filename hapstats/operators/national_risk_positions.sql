-- needs: annual_risk
SELECT aqs_sitecode, parameter_code, parameter, method_code, yr, cancerRisk, position, CAST(ceil(position / 10) AS BIGINT) AS page
FROM (SELECT *, row_number() OVER (ORDER BY round(cancerRisk, 9) DESC NULLS LAST, aqs_sitecode, parameter_code, parameter, method_code, yr) AS position
    FROM annual_risk)

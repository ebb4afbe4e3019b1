-- needs: risk_values
SELECT aqs_sitecode, sum(cancerRisk) AS totalRisk, count(cancerRisk) AS segments
FROM risk_values
GROUP BY aqs_sitecode

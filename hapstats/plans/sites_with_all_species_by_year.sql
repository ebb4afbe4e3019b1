-- needs: annual_risk
SELECT aqs_sitecode, yr, count(DISTINCT parameter) AS countParams_x
FROM annual_risk
WHERE parameter IN ('Benzene', 'Formaldehyde', '1,3-Butadiene')
GROUP BY aqs_sitecode, yr
HAVING count(DISTINCT parameter) = 3

-- needs: annual_risk
SELECT aqs_sitecode
FROM annual_risk
WHERE yr = 2019
GROUP BY aqs_sitecode
ORDER BY count(*) DESC, aqs_sitecode
LIMIT 1

-- needs: annual_risk
SELECT aqs_sitecode, yr, sum(hazard) AS hazardIndex, count(hazard) AS countParams, count(*) - count(hazard) AS countMissing
FROM (SELECT aqs_sitecode, yr, parameter, avg(hazard) AS hazard FROM annual_risk GROUP BY ALL)
GROUP BY aqs_sitecode, yr

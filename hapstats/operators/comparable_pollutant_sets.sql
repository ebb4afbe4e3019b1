-- needs: annual_risk, carcinogens
WITH RECURSIVE measured AS (
    SELECT DISTINCT aqs_sitecode, parameter FROM annual_risk
    WHERE yr = 2019 AND aqs_sitecode IS NOT NULL AND parameter IN (SELECT parameter FROM carcinogens)
), sets AS (
    SELECT aqs_sitecode, [parameter] AS pollutants FROM measured
    UNION ALL
    SELECT s.aqs_sitecode, list_append(s.pollutants, m.parameter)
    FROM sets s JOIN measured m ON m.aqs_sitecode = s.aqs_sitecode AND m.parameter > s.pollutants[-1]
    WHERE len(s.pollutants) < 5
)
SELECT pollutants, count(*) AS sites FROM sets GROUP BY pollutants

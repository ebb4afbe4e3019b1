-- needs: trend_series
WITH m AS (
    SELECT aqs_sitecode, CASE WHEN count(*) = count(cancerRisk) THEN max(cancerRisk) END AS maxRisk
    FROM trend_series
    GROUP BY aqs_sitecode
)
SELECT aqs_sitecode, maxRisk, rank
FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY maxRisk DESC, aqs_sitecode) AS INTEGER) AS rank
    FROM m WHERE maxRisk IS NOT NULL
) t
WHERE rank <= 5

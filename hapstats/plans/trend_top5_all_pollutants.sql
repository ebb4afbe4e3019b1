-- needs: trend_data
WITH m AS (
    SELECT parameter, aqs_sitecode,
        CASE WHEN count(*) = count(cancerRisk) THEN max(cancerRisk) END AS maxRisk
    FROM trend_data
    GROUP BY parameter, aqs_sitecode
)
SELECT parameter, aqs_sitecode, maxRisk, rank
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY parameter ORDER BY maxRisk DESC, aqs_sitecode)
        AS INTEGER) AS rank
    FROM m WHERE maxRisk IS NOT NULL
) t
WHERE rank <= 5

-- needs: annual_risk_stats
SELECT parameter, yr, medRisk, countSites,
    CAST(row_number() OVER (PARTITION BY yr ORDER BY medRisk DESC NULLS LAST, parameter) AS INTEGER)
        AS rank
FROM annual_risk_stats
WHERE countAbove1 > 3

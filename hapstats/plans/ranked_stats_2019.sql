-- needs: annual_risk_stats
SELECT *, CAST(row_number() OVER (ORDER BY medRisk DESC NULLS LAST, parameter) AS INTEGER) AS rank_ord
FROM annual_risk_stats
WHERE yr = 2019 AND countAbove1 > 3

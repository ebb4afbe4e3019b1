-- needs: ranked_stats_2019
SELECT rank_ord AS position, parameter, yr AS Year, countSites AS site_count,
    countAbove1 AS site_count_above_1, countAbove100 AS site_count_above_100,
    round_even(avgRisk, 1) AS mean_cancer_risk, round_even(maxRisk, 1) AS max_cancer_risk,
    round_even(medRisk, 1) AS median_cancer_risk, round_even(avgPctBelowMDL, 1) AS pct_below_mdl
FROM ranked_stats_2019
WHERE rank_ord BETWEEN 11 AND 20

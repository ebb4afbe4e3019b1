-- needs: daily_tidy
SELECT parameter_code, parameter, count(*) AS n, quantile_cont(concentration, 0.25) AS p25, quantile_cont(concentration, 0.5) AS p50,
    quantile_cont(concentration, 0.75) AS p75, quantile_cont(concentration, 0.95) AS p95
FROM daily_tidy WHERE concentration IS NOT NULL GROUP BY parameter_code, parameter

-- needs: site_in_context
WITH v AS (
    SELECT parameter, log10(cancerRisk) AS v FROM site_in_context WHERE cancerRisk > 0
), q AS (
    SELECT parameter, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
        quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY parameter
), f AS (
    SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT f.parameter, f.n,
    pow(10, min(v.v) FILTER (WHERE v.v >= f.lo)) AS lower_whisker,
    pow(10, f.q1) AS q1, pow(10, f.med) AS median, pow(10, f.q3) AS q3,
    pow(10, max(v.v) FILTER (WHERE v.v <= f.hi)) AS upper_whisker,
    count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS n_outliers
FROM f JOIN v ON v.parameter = f.parameter
GROUP BY f.parameter, f.n, f.q1, f.med, f.q3

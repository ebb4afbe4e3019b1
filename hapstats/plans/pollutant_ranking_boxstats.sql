-- needs: pollutant_ranking
WITH v AS (
    SELECT parameter, log10(cancerRisk) AS v
    FROM pollutant_ranking
    WHERE cancerRisk BETWEEN 0.008 AND 3500
), q AS (
    SELECT parameter, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
        quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY parameter
), f AS (
    SELECT q.*, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
), box AS (
    SELECT f.parameter, f.n, f.q1, f.med, f.q3,
        min(v.v) FILTER (WHERE v.v >= f.lo) AS lw,
        max(v.v) FILTER (WHERE v.v <= f.hi) AS uw,
        count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS n_outliers
    FROM f JOIN v ON v.parameter = f.parameter
    GROUP BY f.parameter, f.n, f.q1, f.med, f.q3
)
SELECT b.parameter, l.rank_ord, l.countSites, b.n, pow(10, b.lw) AS lower_whisker,
    pow(10, b.q1) AS q1, pow(10, b.med) AS median, pow(10, b.q3) AS q3,
    pow(10, b.uw) AS upper_whisker, b.n_outliers
FROM box b
JOIN (SELECT DISTINCT parameter, rank_ord, countSites FROM pollutant_ranking) l
    ON l.parameter = b.parameter

-- needs: annual_method, daily_tidy
WITH days AS (
    SELECT d.aqs_sitecode, d.parameter_code, d.parameter, d.method_code, d.yr, d.concentration,
        coalesce(d.belowMDLday = 1, false) AS below,
        CASE WHEN coalesce(d.belowMDLday = 1, false) THEN
            CASE WHEN d.raw_units LIKE 'Micrograms%' THEN d.avgMDL
                WHEN d.raw_units LIKE 'Nanograms%' THEN d.avgMDL / 1000
                ELSE d.avgMDL * c.MW / (c.carbonCount * 24.46) END
            ELSE d.concentration END AS v
    FROM daily_tidy d LEFT JOIN ppbc_species c ON c.parameter = d.parameter AND c.parameter_code = d.parameter_code
    WHERE d.concentration IS NOT NULL
),
steps AS (
    SELECT a.aqs_sitecode, a.parameter_code, a.parameter, a.method_code, a.yr, a.v AS x,
        a.d / count(*) AS share
    FROM (SELECT aqs_sitecode, parameter_code, parameter, method_code, yr, v, count(*) AS d
          FROM days WHERE NOT below GROUP BY ALL) a
    JOIN days b USING (aqs_sitecode, parameter_code, parameter, method_code, yr)
    WHERE b.v <= a.v
    GROUP BY a.aqs_sitecode, a.parameter_code, a.parameter, a.method_code, a.yr, a.v, a.d
),
weighted AS (
    SELECT aqs_sitecode, parameter_code, parameter, method_code, yr, min(x) AS least, product(1 - share) AS rest,
        list_sum(list_transform(list({'x': x, 's': share}), lambda p: p.x * p.s * coalesce(list_product(
            list_transform(list_filter(list({'x': x, 's': share}), lambda q: q.x > p.x), lambda q: 1 - q.s)), 1))) AS held
    FROM steps GROUP BY ALL
),
plain AS (
    SELECT d.aqs_sitecode, d.parameter_code, d.parameter, d.method_code, d.yr, count(*) AS days,
        count(*) FILTER (below) AS nondetects, avg(concentration) AS day_mean,
        avg(v) FILTER (below AND (w.least IS NULL OR v <= w.least)) / 2 AS low,
        any_value(w.rest) AS rest, any_value(w.held) AS held
    FROM days d LEFT JOIN weighted w USING (aqs_sitecode, parameter_code, parameter, method_code, yr)
    GROUP BY ALL
)
SELECT a.aqs_sitecode, a.parameter_code, a.parameter, a.method_code, a.yr, a.yr_avg,
    coalesce(p.days, 0) AS days, coalesce(p.nondetects, 0) AS nondetects, p.day_mean,
    CASE WHEN p.days > 0 THEN coalesce(p.held, 0) + coalesce(coalesce(p.rest, 1) * p.low, 0) END AS km_mean
FROM annual_method a LEFT JOIN plain p USING (aqs_sitecode, parameter_code, parameter, method_code, yr)

-- needs: air_samples, ppbc_species
WITH ranked AS (
    SELECT a.*,
        contains(a.source_file, 'sample') AND NOT contains(a.source_file, 'annual') AS routed,
        row_number() OVER (
            PARTITION BY contains(a.source_file, 'sample') AND NOT contains(a.source_file, 'annual'),
                a.sample_measurement IS NULL,
                a.state_code || a.county_code || a.site_number, a.poc, a.parameter_code,
                a.parameter, a.date_local, a.time_local, a.sample_duration, a.method_code,
                a.units_of_measure, a.detection_limit, a.sample_frequency, a.method_type,
                a.sample_measurement
            ORDER BY a.loaded_at, a.source_file, a.date_of_last_change NULLS FIRST,
                a.qualifier NULLS FIRST, a.method NULLS FIRST, a.latitude NULLS FIRST,
                a.longitude NULLS FIRST, state_code NULLS FIRST, county_code NULLS FIRST) AS rn,
        p.parameter IS NOT NULL AND p.MW IS NOT NULL AND coalesce(p.carbonCount <> 0, false)
            AS convertible
    FROM air_samples a
    LEFT JOIN ppbc_species p ON p.parameter = a.parameter AND p.parameter_code = a.parameter_code
), reasoned AS (
    SELECT *,
        CASE WHEN NOT routed THEN 'not_sample_file'
             WHEN sample_measurement IS NULL THEN 'null_measurement'
             WHEN rn > 1 THEN 'duplicate'
             WHEN NOT coalesce(sample_duration IN ('24 HOUR', '1 HOUR', '3 HOURS', '8 HOUR',
                 '12 HOUR', '15 MINUTE'), false) THEN 'unsupported_duration'
             WHEN NOT coalesce(units_of_measure IN ('Micrograms/cubic meter (25 C)',
                 'Micrograms/cubic meter (LC)', 'Nanograms/cubic meter (25 C)',
                 'Parts per billion Carbon'), false)
                 OR (units_of_measure = 'Parts per billion Carbon' AND NOT convertible)
                 THEN 'unconvertible_unit'
        END AS reason
    FROM ranked
)
SELECT state_code, county_code, site_number, parameter_code, poc, latitude, longitude, parameter,
    date_local, time_local, sample_measurement, units_of_measure, detection_limit, qualifier,
    sample_duration, sample_frequency, method_type, method_code, method, date_of_last_change,
    source_file, loaded_at, reason
FROM reasoned
WHERE reason IS NOT NULL

-- needs: annual_summary_clean
SELECT parameter, sample_duration, required_day_count, count(*) AS count
FROM annual_summary_clean
WHERE sample_duration <> '24 HOUR'
GROUP BY parameter, sample_duration, required_day_count

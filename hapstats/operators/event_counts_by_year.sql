-- needs: annual_summary_clean
SELECT parameter_code, year,
    CASE WHEN count(*) FILTER (WHERE event_type = 'Events Inclucded') > 0
         THEN count(*) FILTER (WHERE event_type = 'Events Inclucded') END AS events_included,
    CASE WHEN count(*) FILTER (WHERE event_type = 'No Events') > 0
         THEN count(*) FILTER (WHERE event_type = 'No Events') END AS no_events
FROM annual_summary_clean
GROUP BY parameter_code, year

-- needs: daily_all
SELECT parameter, CAST(year(date_local) AS INTEGER) AS yr, count(*) AS count
FROM daily_all
GROUP BY 1, 2

-- needs: quarter_tidy
SELECT parameter, yr_qtr, count(*) AS count
FROM quarter_tidy
GROUP BY 1, 2

-- needs: daily_all
SELECT DISTINCT parameter, parameter_code
FROM daily_all
WHERE units_of_measure = 'Parts per billion Carbon'

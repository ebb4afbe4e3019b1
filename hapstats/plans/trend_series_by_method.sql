-- needs: trend_series
SELECT * FROM trend_series WHERE method_code IN ('150', '176')

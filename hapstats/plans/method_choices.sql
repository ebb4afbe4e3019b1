-- needs: trend_count
SELECT DISTINCT method_code FROM trend_count WHERE parameter = 'Benzene'

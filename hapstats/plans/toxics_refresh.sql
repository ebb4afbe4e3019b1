-- needs: clean_samples, daily_all, daily_tidy, quarter_tidy, annual_poc_method, annual_method, parameter_list, parameter_risk, carcinogens, annual_risk, site_list, trend_count, trend_data, trend_sites, risk_sites, site_category, year_list, annual_risk_stats
SELECT 'clean_samples' AS table_name, count(*) AS row_count FROM clean_samples
UNION ALL SELECT 'daily_all', count(*) FROM daily_all
UNION ALL SELECT 'daily_tidy', count(*) FROM daily_tidy
UNION ALL SELECT 'quarter_tidy', count(*) FROM quarter_tidy
UNION ALL SELECT 'annual_poc_method', count(*) FROM annual_poc_method
UNION ALL SELECT 'annual_method', count(*) FROM annual_method
UNION ALL SELECT 'parameter_list', count(*) FROM parameter_list
UNION ALL SELECT 'parameter_risk', count(*) FROM parameter_risk
UNION ALL SELECT 'carcinogens', count(*) FROM carcinogens
UNION ALL SELECT 'annual_risk', count(*) FROM annual_risk
UNION ALL SELECT 'site_list', count(*) FROM site_list
UNION ALL SELECT 'trend_count', count(*) FROM trend_count
UNION ALL SELECT 'trend_data', count(*) FROM trend_data
UNION ALL SELECT 'trend_sites', count(*) FROM trend_sites
UNION ALL SELECT 'risk_sites', count(*) FROM risk_sites
UNION ALL SELECT 'site_category', count(*) FROM site_category
UNION ALL SELECT 'year_list', count(*) FROM year_list
UNION ALL SELECT 'annual_risk_stats', count(*) FROM annual_risk_stats

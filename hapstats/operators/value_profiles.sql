-- needs: clean_samples, daily_all
SELECT DISTINCT 'aqs_sitecode' AS column_name, aqs_sitecode AS value FROM clean_samples
UNION
SELECT DISTINCT 'sample_frequency', sample_frequency FROM clean_samples
UNION
SELECT DISTINCT 'sample_duration', sample_duration FROM clean_samples
UNION
SELECT DISTINCT 'units_of_measure', units_of_measure FROM daily_all

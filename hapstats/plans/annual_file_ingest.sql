-- needs: annual_summaries
SELECT DISTINCT * EXCLUDE (source_file)
FROM annual_summaries
WHERE contains(source_file, 'annual')

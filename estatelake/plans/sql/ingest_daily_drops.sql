SELECT 'inquiries' AS table_name, source_file, count(*) AS n_rows FROM inquiries GROUP BY source_file
UNION ALL
SELECT 'contracts', source_file, count(*) FROM contracts GROUP BY source_file

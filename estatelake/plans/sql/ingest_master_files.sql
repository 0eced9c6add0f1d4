SELECT 'offices' AS table_name, count(*) AS n_rows, 10 AS n_columns FROM offices
UNION ALL SELECT 'properties', count(*), 23 FROM properties
UNION ALL SELECT 'customers', count(*), 15 FROM customers
UNION ALL SELECT 'market_index', count(*), 10 FROM market_index

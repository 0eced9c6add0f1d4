SELECT 'offices' AS table_name, count(*) AS n_rows FROM s_offices
UNION ALL SELECT 'properties', count(*) FROM s_properties
UNION ALL SELECT 'customers', count(*) FROM s_customers
UNION ALL SELECT 'inquiries', count(*) FROM s_inquiries
UNION ALL SELECT 'contracts', count(*) FROM s_contracts

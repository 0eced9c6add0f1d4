WITH rel(child_table, child_column, parent_table, parent_column) AS (VALUES
  ('properties', 'office_id', 'offices', 'office_id'), ('customers', 'registered_office_id', 'offices', 'office_id'),
  ('inquiries', 'office_id', 'offices', 'office_id'), ('contracts', 'office_id', 'offices', 'office_id'),
  ('inquiries', 'customer_id', 'customers', 'customer_id'), ('contracts', 'customer_id', 'customers', 'customer_id'),
  ('inquiries', 'property_id', 'properties', 'property_id'), ('contracts', 'property_id', 'properties', 'property_id'),
  ('contracts', 'inquiry_id', 'inquiries', 'inquiry_id')),
vals AS (
  SELECT 'properties' AS t, 'office_id' AS c, CAST(office_id AS VARCHAR) AS v FROM properties
  UNION ALL SELECT 'customers', 'registered_office_id', CAST(registered_office_id AS VARCHAR) FROM customers
  UNION ALL SELECT 'inquiries', 'office_id', CAST(office_id AS VARCHAR) FROM inquiries
  UNION ALL SELECT 'contracts', 'office_id', CAST(office_id AS VARCHAR) FROM contracts
  UNION ALL SELECT 'inquiries', 'customer_id', CAST(customer_id AS VARCHAR) FROM inquiries
  UNION ALL SELECT 'contracts', 'customer_id', CAST(customer_id AS VARCHAR) FROM contracts
  UNION ALL SELECT 'inquiries', 'property_id', CAST(property_id AS VARCHAR) FROM inquiries
  UNION ALL SELECT 'contracts', 'property_id', CAST(property_id AS VARCHAR) FROM contracts
  UNION ALL SELECT 'contracts', 'inquiry_id', inquiry_id FROM contracts),
parents AS (
  SELECT 'offices' AS t, CAST(office_id AS VARCHAR) AS v FROM offices
  UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR) FROM customers
  UNION ALL SELECT 'properties', CAST(property_id AS VARCHAR) FROM properties
  UNION ALL SELECT 'inquiries', inquiry_id FROM inquiries)
SELECT r.child_table, r.child_column, r.parent_table, r.parent_column, count(*) AS n_rows,
       count(*) FILTER (WHERE v.v IS NULL) AS n_null,
       count(*) FILTER (WHERE v.v IS NOT NULL AND v.v NOT IN (SELECT p.v FROM parents p WHERE p.t = r.parent_table AND p.v IS NOT NULL)) AS n_orphan_rows,
       count(DISTINCT v.v) FILTER (WHERE v.v IS NOT NULL AND v.v NOT IN (SELECT p.v FROM parents p WHERE p.t = r.parent_table AND p.v IS NOT NULL)) AS n_orphan_values
FROM rel r JOIN vals v ON v.t = r.child_table AND v.c = r.child_column
GROUP BY ALL

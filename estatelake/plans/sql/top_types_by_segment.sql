WITH f AS (
  SELECT CASE WHEN c.age < 30 THEN '20代' WHEN c.age < 40 THEN '30代' WHEN c.age < 50 THEN '40代'
              WHEN c.age < 60 THEN '50代' ELSE '60代以上' END AS age_band, c.life_stage, f.property_type
  FROM s_facts f JOIN s_customers c ON f.customer_id = c.customer_id),
g AS (SELECT age_band, life_stage, property_type, count(*) AS n_contracts FROM f GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY age_band, life_stage ORDER BY n_contracts DESC, property_type) AS INT) AS type_rank FROM g)
SELECT age_band, life_stage, type_rank, property_type, n_contracts FROM r WHERE type_rank <= 3

WITH f AS (SELECT f.property_type, ln(p.walk_minutes) AS x, ln(f.settled_price) AS y
           FROM s_facts f JOIN s_properties p ON f.property_id = p.property_id
           WHERE p.walk_minutes >= 1 AND f.settled_price > 0)
SELECT property_type, count(*) AS n_rows,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS elasticity
FROM f GROUP BY property_type

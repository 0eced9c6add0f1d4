WITH meshes AS (SELECT mesh_code, sum(population) AS population FROM map_areas
                WHERE layer = 'pop_mesh' AND year = 2030 GROUP BY mesh_code HAVING sum(population) IS NOT NULL),
sales AS (SELECT g.mesh_code, count(*) AS n FROM s_facts f JOIN p_geo2 g ON f.property_id = g.property_id
          WHERE g.mesh_code IS NOT NULL AND f.contract_date >= DATE '2025-01-01' - INTERVAL 365 DAY
            AND f.contract_date < DATE '2025-01-01' GROUP BY g.mesh_code),
j AS (SELECT CAST(m.population AS DOUBLE) AS x, CAST(coalesce(s.n, 0) AS DOUBLE) AS y FROM meshes m LEFT JOIN sales s USING (mesh_code))
SELECT count(*) AS n_meshes,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)) END AS correlation
FROM j

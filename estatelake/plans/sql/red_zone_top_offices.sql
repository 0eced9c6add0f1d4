WITH s AS (SELECT p.office_id, count(*) AS n_properties, avg(date_diff('day', p.listed_at, DATE '2025-01-01')) AS avg_days_on_market
           FROM s_properties p JOIN p_geo2 g ON p.property_id = g.property_id
           WHERE p.status IN ('売出中', '商談中') AND g.landslide_hazard_grade = '特別警戒区域' GROUP BY p.office_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY avg_days_on_market DESC NULLS LAST, office_id) AS INT) AS office_rank, * FROM s)
SELECT office_rank, office_id, n_properties, avg_days_on_market FROM r WHERE office_rank <= 5

WITH f AS (SELECT f.area_code, f.settled_price, p.walk_minutes FROM s_facts f JOIN s_properties p ON f.property_id = p.property_id)
SELECT area_code, count(*) FILTER (WHERE walk_minutes <= 5) AS n_near,
       avg(settled_price) FILTER (WHERE walk_minutes <= 5) AS avg_price_near,
       count(*) FILTER (WHERE walk_minutes > 15 OR walk_minutes IS NULL) AS n_far,
       avg(settled_price) FILTER (WHERE walk_minutes > 15 OR walk_minutes IS NULL) AS avg_price_far,
       avg(settled_price) FILTER (WHERE walk_minutes <= 5) - avg(settled_price) FILTER (WHERE walk_minutes > 15 OR walk_minutes IS NULL) AS price_gap
FROM f GROUP BY area_code

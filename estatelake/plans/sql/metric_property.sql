SELECT p.property_type, p.status, g.zoning_name,
       CASE WHEN p.walk_minutes <= 5 THEN '5分以内' WHEN p.walk_minutes <= 10 THEN '10分以内'
            WHEN p.walk_minutes <= 15 THEN '15分以内' ELSE '15分超' END AS walk_band,
       g.flood_depth_class,
       count(p.property_id) AS n_properties, avg(p.listing_price) AS avg_listing_price,
       avg(p.assessment_price) AS avg_assessment_price,
       avg(date_diff('day', p.listed_at, DATE '2025-01-01')) AS avg_days_on_market
FROM s_properties p LEFT JOIN p_geo2 g ON p.property_id = g.property_id
GROUP BY ALL

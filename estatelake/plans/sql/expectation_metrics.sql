SELECT 'properties' AS table_name, r.rule, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT coalesce(CASE r.rule WHEN 'built_year_min' THEN built_year >= 1950
              WHEN 'lat_range' THEN lat BETWEEN 20 AND 46 WHEN 'lng_range' THEN lng BETWEEN 122 AND 154
              ELSE listing_price > 0 END, false)) AS n_violations
FROM properties, (VALUES ('built_year_min'), ('lat_range'), ('lng_range'), ('listing_price_positive')) r(rule)
GROUP BY r.rule
UNION ALL
SELECT 'contracts', 'settled_le_listing', count(*), count(*) FILTER (WHERE NOT coalesce(settled_price <= listing_price, false))
FROM contracts
UNION ALL
SELECT 'inquiries', 'funnel_stage_valid', count(*),
       count(*) FILTER (WHERE NOT coalesce(TRIMU(funnel_stage) IN ('反響', '内見', '申込', '成約', '失注'), false))
FROM inquiries

WITH f AS (SELECT *, coalesce(flood_depth_class >= 3, false) AS fl,
                  CAST(discount_amount AS DOUBLE) / NULLIF(listing_price, 0) AS r FROM s_facts)
SELECT 3 AS min_class, count(*) FILTER (WHERE fl) AS n_flooded, avg(r) FILTER (WHERE fl) AS rate_flooded,
       count(*) FILTER (WHERE NOT fl) AS n_other, avg(r) FILTER (WHERE NOT fl) AS rate_other,
       avg(r) FILTER (WHERE fl) - avg(r) FILTER (WHERE NOT fl) AS rate_gap
FROM f

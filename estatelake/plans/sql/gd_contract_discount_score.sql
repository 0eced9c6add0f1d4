WITH f AS (SELECT *, CAST(discount_amount AS DOUBLE) / NULLIF(listing_price, 0) AS discount_rate FROM s_facts),
s AS (SELECT area_code, property_type, avg(discount_rate) AS m, stddev_samp(discount_rate) AS sd, count(discount_rate) AS n
      FROM f GROUP BY ALL)
SELECT f.contract_id, f.office_id, f.property_id, f.customer_id, f.area_code, f.property_type, f.discount_rate,
       CASE WHEN f.discount_rate IS NOT NULL AND s.n >= 2 AND s.sd IS NOT NULL AND s.sd <> 0
            THEN (f.discount_rate - s.m) / s.sd END AS discount_score
FROM f LEFT JOIN s ON f.area_code IS NOT DISTINCT FROM s.area_code AND f.property_type IS NOT DISTINCT FROM s.property_type

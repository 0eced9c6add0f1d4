WITH listed AS (SELECT * FROM s_properties WHERE status = '売出中'),
sales AS (
  SELECT c.contract_id, c.contract_date, c.property_id AS sold_id, c.settled_price / p.floor_area AS per_sqm, p.property_type, p.lat, p.lng
  FROM s_contracts c JOIN s_properties p ON c.property_id = p.property_id
  WHERE p.floor_area > 0 AND c.contract_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
pairs AS (
  SELECT l.property_id, s.contract_id, s.contract_date, s.per_sqm,
         2 * 6371008.8 * asin(sqrt(least(1.0, sin(radians(s.lat - l.lat) / 2) ^ 2
           + cos(radians(l.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - l.lng) / 2) ^ 2))) AS distance_m
  FROM listed l JOIN sales s ON l.property_type = s.property_type AND l.property_id <> s.sold_id),
nearest AS (
  SELECT * FROM pairs WHERE distance_m <= 2000
  QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY distance_m, contract_date DESC, contract_id) <= 5),
means AS (SELECT property_id, count(*) AS n, avg(per_sqm) AS per_sqm FROM nearest GROUP BY property_id),
appraised AS (
  SELECT l.property_id, coalesce(m.n, 0) AS n, m.per_sqm, CASE WHEN l.floor_area > 0 THEN m.per_sqm * l.floor_area END AS price, l.listing_price
  FROM listed l LEFT JOIN means m ON l.property_id = m.property_id)
SELECT property_id, CAST(n AS INT) AS n_comparables, per_sqm AS price_per_sqm, price AS appraised_price,
       CASE WHEN price <> 0 THEN listing_price / price END AS price_ratio
FROM appraised

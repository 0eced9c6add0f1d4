WITH k(table_name, key_columns, n_rows, n_null_keys, n_duplicate_keys, n_rows_in_duplicates) AS (
  SELECT 'offices', 'office_id', (SELECT count(*) FROM offices), (SELECT count(*) FROM offices WHERE office_id IS NULL),
    (SELECT count(*) FROM (SELECT office_id FROM offices WHERE office_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM offices WHERE office_id IS NOT NULL GROUP BY office_id HAVING count(*) > 1))
  UNION ALL SELECT 'properties', 'property_id', (SELECT count(*) FROM properties), (SELECT count(*) FROM properties WHERE property_id IS NULL),
    (SELECT count(*) FROM (SELECT property_id FROM properties WHERE property_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM properties WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1))
  UNION ALL SELECT 'customers', 'customer_id', (SELECT count(*) FROM customers), (SELECT count(*) FROM customers WHERE customer_id IS NULL),
    (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'inquiries', 'inquiry_id', (SELECT count(*) FROM inquiries), (SELECT count(*) FROM inquiries WHERE inquiry_id IS NULL),
    (SELECT count(*) FROM (SELECT inquiry_id FROM inquiries WHERE inquiry_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM inquiries WHERE inquiry_id IS NOT NULL GROUP BY inquiry_id HAVING count(*) > 1))
  UNION ALL SELECT 'contracts', 'contract_id', (SELECT count(*) FROM contracts), (SELECT count(*) FROM contracts WHERE contract_id IS NULL),
    (SELECT count(*) FROM (SELECT contract_id FROM contracts WHERE contract_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM contracts WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1))
  UNION ALL SELECT 'market_index', 'month,area_code,property_type', (SELECT count(*) FROM market_index),
    (SELECT count(*) FROM market_index WHERE month IS NULL OR area_code IS NULL OR property_type IS NULL),
    (SELECT count(*) FROM (SELECT 1 FROM market_index WHERE month IS NOT NULL AND area_code IS NOT NULL AND property_type IS NOT NULL GROUP BY month, area_code, property_type HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM market_index WHERE month IS NOT NULL AND area_code IS NOT NULL AND property_type IS NOT NULL GROUP BY month, area_code, property_type HAVING count(*) > 1))
  UNION ALL SELECT 'map_areas', 'feature_id', (SELECT count(*) FROM map_areas), (SELECT count(*) FROM map_areas WHERE feature_id IS NULL),
    (SELECT count(*) FROM (SELECT feature_id FROM map_areas WHERE feature_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM map_areas WHERE feature_id IS NOT NULL GROUP BY feature_id HAVING count(*) > 1))
  UNION ALL SELECT 'land_prices', 'landprice_id,year,source', (SELECT count(*) FROM land_prices),
    (SELECT count(*) FROM land_prices WHERE landprice_id IS NULL OR year IS NULL OR source IS NULL),
    (SELECT count(*) FROM (SELECT 1 FROM land_prices WHERE landprice_id IS NOT NULL AND year IS NOT NULL AND source IS NOT NULL GROUP BY landprice_id, year, source HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM land_prices WHERE landprice_id IS NOT NULL AND year IS NOT NULL AND source IS NOT NULL GROUP BY landprice_id, year, source HAVING count(*) > 1))
  UNION ALL SELECT 'stations', 'station_id', (SELECT count(*) FROM stations), (SELECT count(*) FROM stations WHERE station_id IS NULL),
    (SELECT count(*) FROM (SELECT station_id FROM stations WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1))
  UNION ALL SELECT 'poi_features', 'poi_id', (SELECT count(*) FROM poi_features), (SELECT count(*) FROM poi_features WHERE poi_id IS NULL),
    (SELECT count(*) FROM (SELECT poi_id FROM poi_features WHERE poi_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM poi_features WHERE poi_id IS NOT NULL GROUP BY poi_id HAVING count(*) > 1))
  UNION ALL SELECT 'address_points', 'block_code', (SELECT count(*) FROM address_points), (SELECT count(*) FROM address_points WHERE block_code IS NULL),
    (SELECT count(*) FROM (SELECT block_code FROM address_points WHERE block_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM address_points WHERE block_code IS NOT NULL GROUP BY block_code HAVING count(*) > 1)))
SELECT table_name, key_columns, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null_keys AS BIGINT) AS n_null_keys,
       CAST(n_duplicate_keys AS BIGINT) AS n_duplicate_keys, CAST(n_rows_in_duplicates AS BIGINT) AS n_rows_in_duplicates FROM k

WITH p AS (
  SELECT * FROM poi_features WHERE source = 'osm' AND tag IN ('shop=convenience', 'shop=supermarket', 'amenity=school')
   AND ((region = 'kanto' AND lat BETWEEN 34.95 AND 36.30 AND lng BETWEEN 138.95 AND 140.90)
     OR (region = 'kansai' AND lat BETWEEN 34.30 AND 35.10 AND lng BETWEEN 135.20 AND 136.10)
     OR (region = 'chubu' AND lat BETWEEN 34.55 AND 35.60 AND lng BETWEEN 136.60 AND 137.85)
     OR (region = 'kyushu' AND lat BETWEEN 33.10 AND 34.10 AND lng BETWEEN 130.00 AND 131.10))),
r AS (
  SELECT *, row_number() OVER (PARTITION BY region, osm_type, osm_id
           ORDER BY tag NULLS LAST, name NULLS LAST, brand NULLS LAST, lat NULLS LAST, lng NULLS LAST) AS rn
  FROM p)
SELECT region, osm_type, osm_id, tag, name, brand, lat, lng FROM r WHERE rn = 1 OR osm_type IS NULL OR osm_id IS NULL

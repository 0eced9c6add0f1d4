WITH osm AS (SELECT 'osm' AS source, arg_min(poi_id, poi_id) AS poi_id, arg_min(name, poi_id) AS name,
                    arg_min(lat, poi_id) AS lat, arg_min(lng, poi_id) AS lng
             FROM poi_features WHERE source = 'osm' AND tag = 'amenity=school' GROUP BY osm_type, osm_id),
ksj AS (SELECT source, poi_id, name, lat, lng FROM poi_features WHERE source = 'ksj' AND tag = 'amenity=school'),
dist AS (
  SELECT a.poi_id AS a_id, b.poi_id AS b_id,
         2 * 6371008.8 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2))) AS d
  FROM osm a, ksj b)
SELECT source, poi_id, name, lat, lng, 'ksj' AS missing_in FROM osm
 WHERE poi_id NOT IN (SELECT a_id FROM dist WHERE d <= 50)
UNION ALL
SELECT source, poi_id, name, lat, lng, 'osm' AS missing_in FROM ksj
 WHERE poi_id NOT IN (SELECT b_id FROM dist WHERE d <= 50)

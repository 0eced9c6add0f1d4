WITH osm AS (SELECT osm_type, osm_id, arg_min(poi_id, poi_id) AS poi_id, arg_min(tag, poi_id) AS tag,
                    arg_min(lat, poi_id) AS lat, arg_min(lng, poi_id) AS lng
             FROM poi_features WHERE source = 'osm' GROUP BY osm_type, osm_id),
pairs AS (
  SELECT p.property_id, o.tag,
         2 * 6371008.8 * asin(sqrt(least(1.0, sin(radians(o.lat - p.lat) / 2) ^ 2
           + cos(radians(p.lat)) * cos(radians(o.lat)) * sin(radians(o.lng - p.lng) / 2) ^ 2))) AS d
  FROM s_properties p JOIN osm o ON abs(o.lat - p.lat) < 0.01 AND abs(o.lng - p.lng) < 0.01)
SELECT p.property_id,
       count(*) FILTER (WHERE tag = 'shop=convenience' AND d <= 500) AS n_convenience,
       count(*) FILTER (WHERE tag = 'shop=supermarket' AND d <= 500) AS n_supermarket,
       count(*) FILTER (WHERE tag = 'amenity=school' AND d <= 500) AS n_school
FROM s_properties p LEFT JOIN pairs x ON p.property_id = x.property_id GROUP BY p.property_id

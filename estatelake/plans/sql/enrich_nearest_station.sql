SELECT property_id, station_id, station_distance_m, CAST(ceil(station_distance_m / 80) AS INT) AS station_walk_minutes
FROM st_near

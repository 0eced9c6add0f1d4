SELECT property_id, flood_depth_class, n_flood_polygons FROM p_geo2

SELECT property_id, zoning_feature_id, zoning_name FROM p_geo2

SELECT property_id, feature_id, layer FROM pf WHERE contains

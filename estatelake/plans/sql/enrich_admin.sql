SELECT property_id, admin_code FROM p_geo2

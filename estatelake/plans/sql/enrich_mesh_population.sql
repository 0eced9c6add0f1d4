SELECT property_id, mesh_code, population FROM p_geo2

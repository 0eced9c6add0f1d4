SELECT property_id, landslide_hazard_grade FROM p_geo2

SELECT * FROM s_properties

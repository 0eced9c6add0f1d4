SELECT * FROM s_offices

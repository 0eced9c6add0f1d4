SELECT feature_id, layer, source_file, crs, CAST(len(geometry) AS INT) AS n_parts,
       CAST(len(flatten(geometry)) AS INT) AS n_rings, CAST(len(flatten(flatten(geometry))) AS INT) AS n_vertices,
       list_min(list_transform(flatten(flatten(geometry)), lambda p: p.x)) AS min_x,
       list_min(list_transform(flatten(flatten(geometry)), lambda p: p.y)) AS min_y,
       list_max(list_transform(flatten(flatten(geometry)), lambda p: p.x)) AS max_x,
       list_max(list_transform(flatten(flatten(geometry)), lambda p: p.y)) AS max_y
FROM map_areas

SELECT feature_id, CAST(part_no AS INT) AS part_no, CAST(ring_no AS INT) AS ring_no, CAST(vertex_no AS INT) AS vertex_no,
       x AS lng, y AS lat FROM fv

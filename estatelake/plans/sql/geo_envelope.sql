SELECT feature_id, min_x AS min_lng, min_y AS min_lat, max_x AS max_lng, max_y AS max_lat FROM fbox

WITH r AS (
  SELECT property_id, updated_at, listing_price, status, count(*) OVER (PARTITION BY property_id) AS n_rows,
         row_number() OVER (PARTITION BY property_id ORDER BY updated_at DESC NULLS LAST, listing_price DESC NULLS LAST,
           assessment_price DESC NULLS LAST, office_id DESC NULLS LAST, property_type DESC NULLS LAST, pref_code DESC NULLS LAST,
           area_code DESC NULLS LAST, address DESC NULLS LAST, lat DESC NULLS LAST, lng DESC NULLS LAST,
           built_year DESC NULLS LAST, floor_area DESC NULLS LAST, land_area DESC NULLS LAST, layout DESC NULLS LAST,
           walk_minutes DESC NULLS LAST, energy_grade DESC NULLS LAST, insulation_grade DESC NULLS LAST,
           quake_grade DESC NULLS LAST) = 1 AS is_survivor
  FROM properties)
SELECT * FROM r WHERE n_rows >= 2

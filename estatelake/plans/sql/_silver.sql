-- Shared definitions: silver tables, map features in degrees, point-in-polygon
-- by brute force over bounding-box candidates, per-property layer attributes,
-- and contract facts.  TRIMU(col) stands for trimming Unicode blanks.
s_properties AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY property_id
             ORDER BY updated_at DESC NULLS LAST, listing_price DESC NULLS LAST,
                      assessment_price DESC NULLS LAST, office_id DESC NULLS LAST, property_type DESC NULLS LAST,
                      pref_code DESC NULLS LAST, area_code DESC NULLS LAST, address DESC NULLS LAST,
                      lat DESC NULLS LAST, lng DESC NULLS LAST, built_year DESC NULLS LAST,
                      floor_area DESC NULLS LAST, land_area DESC NULLS LAST, layout DESC NULLS LAST,
                      walk_minutes DESC NULLS LAST, energy_grade DESC NULLS LAST,
                      insulation_grade DESC NULLS LAST, quake_grade DESC NULLS LAST) AS rn
    FROM (SELECT property_id, office_id, TRIMU(property_type) AS property_type, TRIMU(pref_code) AS pref_code,
                 TRIMU(area_code) AS area_code, TRIMU(address) AS address, lat, lng, built_year, floor_area,
                 land_area, TRIMU(layout) AS layout, walk_minutes, energy_grade, insulation_grade, quake_grade,
                 listing_price, assessment_price, listed_at, TRIMU(status) AS status, updated_at
          FROM properties) t)
  WHERE rn = 1 AND coalesce(built_year >= 1950, false) AND coalesce(lat BETWEEN 20 AND 46, false)
    AND coalesce(lng BETWEEN 122 AND 154, false) AND coalesce(listing_price > 0, false)
),
s_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY customer_id
             ORDER BY first_contact_date DESC NULLS LAST, name ASC NULLS LAST) AS rn
    FROM (SELECT customer_id, TRIMU(name) AS name, age, TRIMU(gender) AS gender, TRIMU(phone) AS phone,
                 TRIMU(home_area) AS home_area, registered_office_id, first_contact_date,
                 TRIMU(income_range) AS income_range, TRIMU(family) AS family, TRIMU(life_stage) AS life_stage,
                 TRIMU(wanted_type) AS wanted_type, budget_max FROM customers) t)
  WHERE rn = 1
),
s_inquiries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY inquiry_id
             ORDER BY received_at, source_file, funnel_stage, customer_id NULLS LAST, office_id NULLS LAST,
                      property_id NULLS LAST, inquiry_date NULLS LAST, visit_kind NULLS LAST, status NULLS LAST,
                      memo NULLS LAST) AS rn
    FROM (SELECT TRIMU(inquiry_id) AS inquiry_id, customer_id, office_id, property_id, inquiry_date,
                 TRIMU(visit_kind) AS visit_kind, TRIMU(funnel_stage) AS funnel_stage, TRIMU(status) AS status,
                 TRIMU(memo) AS memo, received_at, TRIMU(source_file) AS source_file FROM inquiries) t
    WHERE funnel_stage IN ('反響', '内見', '申込', '成約', '失注'))
  WHERE rn = 1
),
s_contracts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT t.*, row_number() OVER (PARTITION BY contract_id
             ORDER BY received_at, source_file, settled_price, inquiry_id NULLS LAST, customer_id NULLS LAST,
                      office_id NULLS LAST, property_id NULLS LAST, contract_date NULLS LAST, listing_price NULLS LAST,
                      discount_amount NULLS LAST, commission NULLS LAST, payment_method NULLS LAST) AS rn
    FROM (SELECT contract_id, TRIMU(inquiry_id) AS inquiry_id, customer_id, office_id, property_id,
                 contract_date, settled_price, listing_price, discount_amount, commission,
                 TRIMU(payment_method) AS payment_method, received_at, TRIMU(source_file) AS source_file
          FROM contracts) t
    WHERE coalesce(settled_price <= listing_price, false))
  WHERE rn = 1
),
s_offices AS (
  SELECT office_id, TRIMU(office_name) AS office_name, office_kind, pref_code,
         CASE pref_code WHEN '11' THEN '埼玉県' WHEN '12' THEN '千葉県' WHEN '13' THEN '東京都'
              WHEN '14' THEN '神奈川県' WHEN '23' THEN '愛知県' WHEN '27' THEN '大阪府' WHEN '40' THEN '福岡県' END AS pref_name,
         TRIMU(city) AS city, lat, lng, opened_on
  FROM offices WHERE pref_code IN ('11', '12', '13', '14', '23', '27', '40')
),
-- vertices of every feature, converted to degrees (EPSG:6677: inverse transverse Mercator, GRS80)
fv_parts AS (
  SELECT feature_id, crs, unnest(geometry) AS part, generate_subscripts(geometry, 1) - 1 AS part_no FROM map_areas
),
fv_rings AS (
  SELECT feature_id, crs, part_no, unnest(part) AS ring, generate_subscripts(part, 1) - 1 AS ring_no FROM fv_parts
),
fv_raw AS (
  SELECT feature_id, crs, part_no, ring_no, unnest(ring) AS v, generate_subscripts(ring, 1) - 1 AS vertex_no
  FROM fv_rings
),
fv_tm1 AS (
  SELECT *, v.y / 6366812.400856471 + 0.625924538862357 AS xi, v.x / 6366812.400856471 AS eta FROM fv_raw
),
fv_tm2 AS (
  SELECT *,
    xi - (0.0008377321681620353 * sin(2*xi) * cosh(2*eta) + 5.905870210368961e-08 * sin(4*xi) * cosh(4*eta)
          + 1.6734826899173422e-10 * sin(6*xi) * cosh(6*eta) + 2.16479808256513e-13 * sin(8*xi) * cosh(8*eta)) AS xip,
    eta - (0.0008377321681620353 * cos(2*xi) * sinh(2*eta) + 5.905870210368961e-08 * cos(4*xi) * sinh(4*eta)
          + 1.6734826899173422e-10 * cos(6*xi) * sinh(6*eta) + 2.16479808256513e-13 * cos(8*xi) * sinh(8*eta)) AS etap
  FROM fv_tm1
),
fv_tm3 AS (
  SELECT *, asin(sin(xip) / cosh(etap)) AS chi, atan2(sinh(etap), cos(xip)) AS lam FROM fv_tm2
),
fv AS (
  SELECT feature_id, part_no, ring_no, vertex_no,
    CASE WHEN crs = 'EPSG:6677' THEN degrees(lam) + 139.83333333333334 ELSE v.x END AS x,
    CASE WHEN crs = 'EPSG:6677' THEN degrees(chi + 0.0033565514856043126 * sin(2*chi) + 6.571873263127178e-06 * sin(4*chi)
         + 1.7646404372866217e-08 * sin(6*chi) + 5.387753890009473e-11 * sin(8*chi)) ELSE v.y END AS y
  FROM fv_tm3
),
fbox AS (
  SELECT feature_id, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM fv GROUP BY feature_id
),
fedge AS (
  SELECT a.feature_id, a.part_no, a.ring_no, a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by
  FROM fv a JOIN fv b ON a.feature_id = b.feature_id AND a.part_no = b.part_no AND a.ring_no = b.ring_no
   AND b.vertex_no = a.vertex_no + 1
),
pf_cand AS (
  SELECT p.property_id, p.lat AS py, p.lng AS px, f.feature_id
  FROM s_properties p JOIN fbox f ON p.lng BETWEEN f.min_x AND f.max_x AND p.lat BETWEEN f.min_y AND f.max_y
),
pf_ring AS (
  SELECT c.property_id, c.feature_id, e.part_no, e.ring_no,
    bool_or(abs((e.bx - e.ax) * (c.py - e.ay) - (e.by - e.ay) * (c.px - e.ax))
              <= 1e-9 * greatest(sqrt((e.bx - e.ax)^2 + (e.by - e.ay)^2), 1e-300)
            AND c.px BETWEEN least(e.ax, e.bx) - 1e-9 AND greatest(e.ax, e.bx) + 1e-9
            AND c.py BETWEEN least(e.ay, e.by) - 1e-9 AND greatest(e.ay, e.by) + 1e-9) AS on_edge,
    sum(CASE WHEN ((e.ay > c.py) <> (e.by > c.py))
              AND c.px < (e.bx - e.ax) * (c.py - e.ay) / (e.by - e.ay) + e.ax THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM pf_cand c JOIN fedge e ON c.feature_id = e.feature_id
  GROUP BY ALL
),
pf_part AS (
  SELECT property_id, feature_id, part_no,
    bool_or(ring_no = 0 AND (on_edge OR odd)) AND NOT bool_or(ring_no > 0 AND odd AND NOT on_edge) AS covers,
    bool_or(ring_no = 0 AND odd AND NOT on_edge) AND NOT bool_or(ring_no > 0 AND (odd OR on_edge)) AS contains
  FROM pf_ring GROUP BY ALL
),
pf AS (
  SELECT p.property_id, p.feature_id, m.layer, m.zoning_name, m.depth_class, m.hazard_grade, m.admin_code,
         m.mesh_code, m.year, m.population, bool_or(covers) AS covers, bool_or(contains) AS contains
  FROM pf_part p JOIN map_areas m ON p.feature_id = m.feature_id
  GROUP BY ALL
),
p_geo AS (
  SELECT s.property_id,
    (SELECT min(feature_id) FROM pf WHERE pf.property_id = s.property_id AND covers AND layer = 'zoning') AS zoning_feature_id,
    (SELECT max(depth_class) FROM pf WHERE pf.property_id = s.property_id AND covers AND layer = 'flood') AS flood_depth_class,
    (SELECT count(*) FROM pf WHERE pf.property_id = s.property_id AND covers AND layer = 'flood') AS n_flood_polygons,
    CASE WHEN EXISTS (SELECT 1 FROM pf WHERE pf.property_id = s.property_id AND covers AND layer = 'landslide' AND hazard_grade = '特別警戒区域') THEN '特別警戒区域'
         WHEN EXISTS (SELECT 1 FROM pf WHERE pf.property_id = s.property_id AND covers AND layer = 'landslide' AND hazard_grade = '警戒区域') THEN '警戒区域' END AS landslide_hazard_grade,
    (SELECT min(admin_code) FROM pf WHERE pf.property_id = s.property_id AND covers AND layer = 'admin') AS admin_code,
    (SELECT arg_min(mesh_code, (mesh_code IS NULL, coalesce(mesh_code, ''), population IS NULL, population)) FROM pf
      WHERE pf.property_id = s.property_id AND covers AND layer = 'pop_mesh' AND year = 2030) AS mesh_code,
    (SELECT arg_min(population, (mesh_code IS NULL, coalesce(mesh_code, ''), population IS NULL, population)) FROM pf
      WHERE pf.property_id = s.property_id AND covers AND layer = 'pop_mesh' AND year = 2030) AS population
  FROM s_properties s
),
p_geo2 AS (
  SELECT g.*, z.zoning_name
  FROM p_geo g LEFT JOIN map_areas z ON z.feature_id = g.zoning_feature_id
),
s_facts AS (
  SELECT c.contract_id, c.office_id, c.property_id, c.contract_date,
         CAST(date_trunc('month', c.contract_date) AS DATE) AS contract_month,
         c.settled_price, c.listing_price, c.discount_amount, c.commission, c.payment_method, c.customer_id,
         p.property_type, p.area_code, g.flood_depth_class, g.landslide_hazard_grade,
         CASE WHEN g.landslide_hazard_grade = '特別警戒区域' THEN 'レッドゾーン'
              WHEN g.landslide_hazard_grade = '警戒区域' THEN 'イエローゾーン'
              WHEN g.flood_depth_class IS NOT NULL THEN '浸水想定区域'
              ELSE 'ハザードなし' END AS hazard_type
  FROM s_contracts c JOIN s_properties p ON c.property_id = p.property_id
  LEFT JOIN p_geo2 g ON c.property_id = g.property_id
),
-- land-price sites: each (landprice_id, source) at its latest priced year
lp_sites AS (
  SELECT landprice_id, source, arg_max(year, year) AS year, arg_max(price_per_sqm, year) AS price_per_sqm,
         arg_max(lat, year) AS lat, arg_max(lng, year) AS lng
  FROM land_prices WHERE price_per_sqm IS NOT NULL GROUP BY landprice_id, source
),
lp_near AS (
  SELECT * FROM (
    SELECT p.property_id, s.landprice_id, s.source, s.year, s.price_per_sqm,
           2 * 6371008.8 * asin(sqrt(least(1.0, sin(radians(s.lat - p.lat) / 2) ^ 2
             + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - p.lng) / 2) ^ 2))) AS distance_m
    FROM s_properties p, lp_sites s
    WHERE abs(s.lat - p.lat) < 0.05 AND abs(s.lng - p.lng) < 0.05)
  WHERE distance_m <= 2000
),
lp_ranked AS (
  SELECT property_id, CAST(row_number() OVER (PARTITION BY property_id ORDER BY distance_m, landprice_id, source) AS INT) AS site_rank,
         landprice_id, source, year, price_per_sqm, distance_m
  FROM lp_near QUALIFY site_rank <= 3
),
lp_est AS (
  SELECT p.property_id, CAST(count(r.property_id) AS INT) AS n_sites,
         sum(r.price_per_sqm / greatest(r.distance_m, 1.0)) / sum(1.0 / greatest(r.distance_m, 1.0)) AS landprice_estimate,
         any_value(p.assessment_price) AS assessment_price, any_value(coalesce(p.land_area, p.floor_area)) AS area
  FROM s_properties p LEFT JOIN lp_ranked r ON p.property_id = r.property_id GROUP BY p.property_id
),
lp_enriched AS (
  SELECT property_id, n_sites, landprice_estimate,
         CASE WHEN landprice_estimate * area <> 0 THEN assessment_price / (landprice_estimate * area) END AS landprice_ratio,
         CASE WHEN n_sites = 0 THEN 'no_landprice_within_2km' END AS landprice_null_reason
  FROM lp_est
),
st_near AS (
  SELECT p.property_id,
         arg_min(s.station_id, (2 * 6371008.8 * asin(sqrt(least(1.0, sin(radians(s.lat - p.lat) / 2) ^ 2
             + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - p.lng) / 2) ^ 2))), s.station_id)) AS station_id,
         min(2 * 6371008.8 * asin(sqrt(least(1.0, sin(radians(s.lat - p.lat) / 2) ^ 2
             + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - p.lng) / 2) ^ 2)))) AS station_distance_m
  FROM s_properties p, stations s GROUP BY p.property_id
),

WITH one_site AS (SELECT landprice_id, source, arg_max(lat, (year, lat, lng)) AS lat, arg_max(lng, (year, lat, lng)) AS lng
                  FROM land_prices GROUP BY ALL),
admin AS (SELECT m.feature_id, m.admin_code FROM map_areas m WHERE m.layer = 'admin'),
cand AS (SELECT s.landprice_id, s.source, s.lat AS py, s.lng AS px, b.feature_id
         FROM one_site s JOIN fbox b ON s.lng BETWEEN b.min_x AND b.max_x AND s.lat BETWEEN b.min_y AND b.max_y
         WHERE b.feature_id IN (SELECT feature_id FROM admin)),
ring AS (
  SELECT c.landprice_id, c.source, c.feature_id, e.part_no, e.ring_no,
    bool_or(abs((e.bx - e.ax) * (c.py - e.ay) - (e.by - e.ay) * (c.px - e.ax))
              <= 1e-9 * greatest(sqrt((e.bx - e.ax)^2 + (e.by - e.ay)^2), 1e-300)
            AND c.px BETWEEN least(e.ax, e.bx) - 1e-9 AND greatest(e.ax, e.bx) + 1e-9
            AND c.py BETWEEN least(e.ay, e.by) - 1e-9 AND greatest(e.ay, e.by) + 1e-9) AS on_edge,
    sum(CASE WHEN ((e.ay > c.py) <> (e.by > c.py))
              AND c.px < (e.bx - e.ax) * (c.py - e.ay) / (e.by - e.ay) + e.ax THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM cand c JOIN fedge e ON c.feature_id = e.feature_id GROUP BY ALL),
part AS (SELECT landprice_id, source, feature_id, part_no,
                bool_or(ring_no = 0 AND (on_edge OR odd)) AND NOT bool_or(ring_no > 0 AND odd AND NOT on_edge) AS covers
         FROM ring GROUP BY ALL),
site_admin AS (SELECT p.landprice_id, p.source, min(a.admin_code) AS admin_code
               FROM part p JOIN admin a ON p.feature_id = a.feature_id WHERE p.covers GROUP BY ALL),
g AS (SELECT sa.admin_code, l.year, count(*) AS n_sites, avg(l.price_per_sqm) AS avg_price_per_sqm
      FROM (SELECT DISTINCT ON (landprice_id, source, year) * FROM land_prices WHERE price_per_sqm IS NOT NULL) l
      JOIN site_admin sa ON l.landprice_id = sa.landprice_id AND l.source = sa.source GROUP BY ALL)
SELECT *, 100.0 * avg_price_per_sqm / first_value(avg_price_per_sqm) OVER (PARTITION BY admin_code ORDER BY year NULLS LAST
          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS land_price_index
FROM g

WITH d AS (SELECT l.property_id, l.landprice_ratio, l.landprice_estimate, p.assessment_price
           FROM lp_enriched l JOIN s_properties p ON l.property_id = p.property_id WHERE l.landprice_ratio IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY abs(landprice_ratio - 1) DESC, property_id) AS INT) AS divergence_rank, * FROM d)
SELECT divergence_rank, property_id, landprice_ratio, landprice_estimate, assessment_price FROM r WHERE divergence_rank <= 10

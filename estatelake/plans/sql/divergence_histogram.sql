WITH d AS (SELECT p.area_code, CAST(least(floor(l.landprice_ratio * 10), 20) AS INT) AS bin
           FROM lp_enriched l JOIN s_properties p ON l.property_id = p.property_id WHERE l.landprice_ratio IS NOT NULL)
SELECT area_code, bin, bin / 10.0 AS bin_low, count(*) AS n_properties FROM d GROUP BY ALL

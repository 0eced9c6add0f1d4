SELECT property_type, status, count(*) AS n_properties, CAST(sum(listing_price) AS BIGINT) AS total_listing_price,
       avg(listing_price) AS avg_listing_price
FROM s_properties GROUP BY ALL

WITH l AS (SELECT property_id, property_type, office_id, CAST(date_diff('day', listed_at, DATE '2025-01-01') AS INT) AS days_on_market
           FROM s_properties WHERE status = '売出中'),
a AS (SELECT *, avg(days_on_market) OVER (PARTITION BY property_type) AS type_avg_days FROM l)
SELECT * FROM a WHERE days_on_market >= 180 AND days_on_market > type_avg_days

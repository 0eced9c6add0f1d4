SELECT hazard_type, count(contract_id) AS n_contracts,
       avg(CAST(discount_amount AS DOUBLE) / NULLIF(listing_price, 0)) AS avg_discount_rate
FROM s_facts GROUP BY hazard_type ORDER BY avg_discount_rate DESC NULLS LAST, hazard_type

SELECT office_id, contract_month, property_type, area_code, hazard_type,
       count(contract_id) AS n_contracts, CAST(sum(settled_price) AS BIGINT) AS total_settled_price,
       avg(settled_price) AS avg_settled_price, CAST(sum(discount_amount) AS BIGINT) AS total_discount_amount,
       avg(CAST(discount_amount AS DOUBLE) / NULLIF(listing_price, 0)) AS avg_discount_rate,
       CAST(sum(commission) AS BIGINT) AS total_commission,
       avg(CAST(commission AS DOUBLE) / NULLIF(settled_price, 0)) AS avg_commission_rate
FROM s_facts GROUP BY ALL

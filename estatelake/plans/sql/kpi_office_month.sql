SELECT office_id, contract_month, count(contract_id) AS n_contracts,
       CAST(sum(settled_price) AS BIGINT) AS total_settled_price,
       avg(CAST(discount_amount AS DOUBLE) / NULLIF(listing_price, 0)) AS avg_discount_rate
FROM s_facts GROUP BY office_id, contract_month ORDER BY office_id, contract_month

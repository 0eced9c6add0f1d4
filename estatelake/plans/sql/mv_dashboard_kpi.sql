SELECT CAST(date_trunc('month', contract_date) AS DATE) AS month, office_id, count(*) AS n_contracts,
       CAST(sum(settled_price) AS BIGINT) AS total_settled_price,
       avg(CAST(commission AS DOUBLE) / NULLIF(settled_price, 0)) AS avg_commission_rate
FROM s_contracts GROUP BY ALL

SELECT office_id, CAST(date_trunc('month', contract_date) AS DATE) AS sales_month, count(*) AS n_contracts,
       CAST(sum(settled_price) AS BIGINT) AS total_settled_price, CAST(sum(commission) AS BIGINT) AS total_commission
FROM s_contracts GROUP BY ALL

SELECT contract_month, count(*) AS n_contracts,
       count(*) FILTER (WHERE payment_method = 'loan') AS n_loan_contracts,
       CAST(coalesce(sum(settled_price) FILTER (WHERE payment_method = 'loan'), 0) AS BIGINT) AS loan_settled_total
FROM s_facts GROUP BY contract_month

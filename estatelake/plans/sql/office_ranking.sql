WITH g AS (SELECT CAST(date_trunc('month', contract_date) AS DATE) AS month, office_id, count(*) AS n_contracts
           FROM s_contracts GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_contracts DESC, office_id) AS INT) AS office_rank FROM g

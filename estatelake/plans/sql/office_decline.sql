WITH m AS (SELECT office_id, CAST(date_trunc('month', contract_date) AS DATE) AS month, count(*) AS n
           FROM s_contracts GROUP BY ALL),
b AS (SELECT min(month) AS m0, max(month) AS m1 FROM m),
months AS (SELECT CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
grid AS (SELECT o.office_id, months.month FROM (SELECT DISTINCT office_id FROM m) o, months),
filled AS (SELECT g.office_id, g.month, coalesce(m.n, 0) AS n_contracts FROM grid g LEFT JOIN m USING (office_id, month)),
w AS (SELECT *, avg(n_contracts) OVER (PARTITION BY office_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_avg,
             count(*) OVER (PARTITION BY office_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS k
      FROM filled)
SELECT office_id, month, n_contracts, trailing_avg FROM w WHERE k = 3 AND n_contracts < trailing_avg

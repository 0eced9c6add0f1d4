WITH last AS (SELECT customer_id, max(inquiry_date) AS d FROM s_inquiries GROUP BY customer_id),
money AS (SELECT customer_id, count(*) AS n, sum(settled_price) AS total FROM s_contracts GROUP BY customer_id),
seg AS (SELECT l.customer_id, CAST((2025 * 12 + 1) - (year(l.d) * 12 + month(l.d)) AS INT) AS months_since_contact,
               CAST(coalesce(m.total, 0) AS BIGINT) AS total_settled_price, CAST(coalesce(m.n, 0) AS BIGINT) AS n_contracts
        FROM last l LEFT JOIN money m USING (customer_id)),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_settled_price DESC, customer_id) AS INT) AS ltv_rank, *,
             CASE WHEN total_settled_price >= 100000000 THEN 'at_risk' ELSE 'dormant' END AS rm_segment
      FROM seg WHERE months_since_contact > 6)
SELECT ltv_rank, customer_id, months_since_contact, total_settled_price, n_contracts, rm_segment FROM r WHERE ltv_rank <= 100

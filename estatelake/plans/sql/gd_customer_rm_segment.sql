WITH last AS (SELECT customer_id, max(inquiry_date) AS last_contact_date FROM s_inquiries GROUP BY customer_id),
money AS (SELECT customer_id, count(*) AS n, sum(settled_price) AS total FROM s_contracts GROUP BY customer_id),
j AS (
  SELECT l.customer_id, l.last_contact_date,
         CAST((2025 * 12 + 1) - (year(l.last_contact_date) * 12 + month(l.last_contact_date)) AS INT) AS months_since_contact,
         CAST(coalesce(m.n, 0) AS BIGINT) AS n_contracts, CAST(coalesce(m.total, 0) AS BIGINT) AS total_settled_price
  FROM last l LEFT JOIN money m ON l.customer_id = m.customer_id)
SELECT *, CASE WHEN months_since_contact <= 6 AND total_settled_price >= 100000000 THEN 'loyal'
               WHEN months_since_contact <= 6 THEN 'active'
               WHEN total_settled_price >= 100000000 THEN 'at_risk' ELSE 'dormant' END AS rm_segment
FROM j

WITH last AS (SELECT customer_id, max(inquiry_date) AS last_contact_date FROM s_inquiries GROUP BY customer_id),
money AS (SELECT customer_id, count(*) AS n, sum(settled_price) AS total FROM s_contracts GROUP BY customer_id),
seg AS (
  SELECT l.customer_id,
         (2025 * 12 + 1) - (year(l.last_contact_date) * 12 + month(l.last_contact_date)) AS months_since_contact,
         coalesce(m.n, 0) AS n_contracts, coalesce(m.total, 0) AS total_settled_price
  FROM last l LEFT JOIN money m ON l.customer_id = m.customer_id),
seg2 AS (
  SELECT *, CASE WHEN months_since_contact <= 6 AND total_settled_price >= 100000000 THEN 'loyal'
                 WHEN months_since_contact <= 6 THEN 'active'
                 WHEN total_settled_price >= 100000000 THEN 'at_risk' ELSE 'dormant' END AS rm_segment FROM seg)
SELECT s.rm_segment, c.life_stage,
       CASE WHEN c.age < 30 THEN '20代' WHEN c.age < 40 THEN '30代' WHEN c.age < 50 THEN '40代'
            WHEN c.age < 60 THEN '50代' ELSE '60代以上' END AS age_band,
       c.gender, count(c.customer_id) AS n_customers,
       avg(s.total_settled_price) AS avg_total_settled_price, avg(s.n_contracts) AS avg_n_contracts
FROM s_customers c LEFT JOIN seg2 s ON c.customer_id = s.customer_id
GROUP BY ALL

WITH g AS (SELECT CAST(date_trunc('month', inquiry_date) AS DATE) AS month, office_id, funnel_stage, count(*) AS n_inquiries
           FROM s_inquiries GROUP BY ALL)
SELECT *, CAST(n_inquiries AS DOUBLE) / sum(n_inquiries) OVER (PARTITION BY month, office_id) AS stage_share FROM g

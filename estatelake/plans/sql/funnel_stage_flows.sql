WITH stages AS (SELECT unnest(['反響', '内見', '申込', '成約', '失注']) AS to_stage, unnest(range(5)) AS place),
trimmed AS (SELECT inquiry_id, received_at, TRIMU(funnel_stage) AS to_stage FROM inquiries),
moves AS (
  SELECT *, lag(to_stage) OVER (PARTITION BY inquiry_id ORDER BY received_at, place) AS from_stage FROM trimmed JOIN stages USING (to_stage))
SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, from_stage, to_stage, count(*) AS n_moves
FROM moves WHERE from_stage IS DISTINCT FROM to_stage GROUP BY ALL

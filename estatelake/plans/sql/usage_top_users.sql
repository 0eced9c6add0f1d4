WITH g AS (SELECT user_id, count(DISTINCT event_id) AS n_events, count(DISTINCT event_type) AS n_objects,
                  min(ts) AS first_ts, max(ts) AS last_ts FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INT) AS user_rank, * FROM g)
SELECT user_rank, user_id, n_events, n_objects, first_ts, last_ts FROM r WHERE user_rank <= 10

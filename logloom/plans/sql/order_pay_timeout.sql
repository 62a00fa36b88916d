-- Create-then-pay within 1 second: the user's next event (by ts, seq) after each create.
WITH e AS (SELECT DISTINCT seq, user_id, event_type, ts FROM order_events),
n AS (
  SELECT *, lead(event_type) OVER w AS n_kind, lead(ts) OVER w AS n_ts, lead(seq) OVER w AS n_seq,
         lead(1) OVER w AS n_exists
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)
), c AS (
  SELECT *, ts + INTERVAL 1 SECOND AS deadline FROM n WHERE event_type = 'create'
), s AS (
  SELECT *, CASE WHEN n_exists IS NOT NULL AND n_ts < deadline AND n_kind = 'pay' THEN 'success'
                 WHEN n_exists IS NULL OR n_ts >= deadline THEN 'timeout' END AS status
  FROM c
)
SELECT seq AS create_seq, user_id, status, ts AS start_ts,
       CASE WHEN status = 'success' THEN n_ts ELSE deadline END AS end_ts,
       CASE WHEN status = 'success' THEN n_seq END AS pay_seq
FROM s WHERE status IS NOT NULL

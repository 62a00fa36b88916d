WITH events AS (
  SELECT DISTINCT seq, user_id, event_type, ts FROM order_events WHERE event_type IN ('create', 'pay', 'cancel')
), followed AS (
  SELECT *, lead(event_type) OVER next_event AS outcome, lead(ts) OVER next_event AS outcome_ts
  FROM events WINDOW next_event AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT CAST(ts AS DATE) AS day, count(*) AS created,
       count(*) FILTER (outcome = 'pay') AS paid,
       count(*) FILTER (outcome = 'cancel') AS cancelled,
       count(*) FILTER (outcome = 'create') AS replaced,
       count(*) FILTER (outcome IS NULL) AS open,
       avg(epoch_us(outcome_ts) - epoch_us(ts)) FILTER (outcome = 'pay') / 1000000 AS avg_pay_seconds
FROM followed WHERE event_type = 'create' GROUP BY 1

WITH activity AS (
  SELECT DISTINCT user_id, CAST(gmt_create AS DATE) AS day FROM sys_log WHERE user_id IS NOT NULL AND gmt_create IS NOT NULL
), joined AS (
  SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort FROM activity
), sizes AS (
  SELECT cohort, count(DISTINCT user_id) AS users FROM joined GROUP BY cohort
), grid AS (
  SELECT cohort, users, CAST(unnest(range(0, (SELECT max(day) FROM activity) - cohort + 1)) AS INTEGER) AS day_no FROM sizes
), counts AS (
  SELECT cohort, CAST(day - cohort AS INTEGER) AS day_no, count(*) AS active FROM joined GROUP BY ALL
)
SELECT cohort, day_no, users, coalesce(active, 0) AS active, round_even(coalesce(active, 0) / users, 4) AS retention
FROM grid LEFT JOIN counts USING (cohort, day_no)

-- Age of each user's latest row as of 2026-04-01 00:00:00 UTC, with Chinese "ago" texts.
WITH l AS (
  SELECT user_id, max(gmt_create) AS last_seen FROM sys_log
  WHERE user_id IS NOT NULL AND gmt_create IS NOT NULL AND epoch_us(gmt_create) <= 1775001600000000
  GROUP BY user_id
), a AS (
  SELECT user_id, last_seen, CAST((1775001600000000 - epoch_us(last_seen)) // 1000000 AS BIGINT) AS age_seconds FROM l
), u AS (
  SELECT *, age_seconds // 86400 AS d, age_seconds % 86400 // 3600 AS h, age_seconds % 3600 // 60 AS m, age_seconds % 60 AS s FROM a
)
SELECT user_id, last_seen, age_seconds,
       CASE WHEN d > 0 THEN d || '天前' WHEN h > 0 THEN h || '小时前' WHEN m > 0 THEN m || '分前'
            WHEN s > 0 THEN s || '秒前' ELSE '前' END AS age_text,
       (CASE WHEN d > 0 THEN d || '天' ELSE '' END) || (CASE WHEN h > 0 THEN h || '小时' ELSE '' END) ||
       (CASE WHEN m > 0 THEN m || '分' ELSE '' END) || (CASE WHEN s > 0 THEN s || '秒' ELSE '' END) || '前' AS age_text_full
FROM u

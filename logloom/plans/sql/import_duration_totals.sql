-- Per batch: stock-age H:m:s totals and millisecond handling totals with readable texts.
WITH r AS (
  SELECT batch_name,
         CASE WHEN regexp_matches(stock_age, '^[0-9]+(:[0-9]+){0,2}$') THEN
           coalesce(TRY_CAST(string_split(stock_age, ':')[1] AS BIGINT), 0) * 3600
           + coalesce(TRY_CAST(string_split(stock_age, ':')[2] AS BIGINT), 0) * 60
           + coalesce(TRY_CAST(string_split(stock_age, ':')[3] AS BIGINT), 0) END AS age,
         CASE WHEN regexp_matches(handle_ms, '^[0-9]+$') THEN TRY_CAST(handle_ms AS BIGINT) END AS ms
  FROM import_rows
), g AS (
  SELECT batch_name, CAST(coalesce(sum(age), 0) AS BIGINT) AS age_seconds, count(*) FILTER (WHERE age IS NULL) AS age_bad,
         CAST(coalesce(sum(ms), 0) // 1000 AS BIGINT) AS handle_seconds, count(*) FILTER (WHERE ms IS NULL) AS ms_bad
  FROM r GROUP BY batch_name
)
SELECT batch_name, age_seconds,
       (CASE WHEN age_seconds // 86400 > 0 THEN (age_seconds // 86400) || '天' ELSE '' END) ||
       (CASE WHEN age_seconds % 86400 // 3600 > 0 THEN (age_seconds % 86400 // 3600) || '时' ELSE '' END) ||
       (CASE WHEN age_seconds % 3600 // 60 > 0 THEN (age_seconds % 3600 // 60) || '分' ELSE '' END) ||
       (CASE WHEN age_seconds % 60 > 0 THEN (age_seconds % 60) || '秒' ELSE '' END) AS age_text,
       printf('%d, %02d:%02d:%02d', age_seconds // 86400, age_seconds % 86400 // 3600, age_seconds % 3600 // 60, age_seconds % 60) AS age_clock,
       age_bad, handle_seconds,
       (CASE WHEN handle_seconds // 86400 > 0 THEN (handle_seconds // 86400) || '天' ELSE '' END) ||
       (CASE WHEN handle_seconds % 86400 // 3600 > 0 THEN (handle_seconds % 86400 // 3600) || '时' ELSE '' END) ||
       (CASE WHEN handle_seconds % 3600 // 60 > 0 THEN (handle_seconds % 3600 // 60) || '分' ELSE '' END) ||
       (CASE WHEN handle_seconds % 60 > 0 THEN (handle_seconds % 60) || '秒' ELSE '' END) AS handle_text,
       ms_bad
FROM g

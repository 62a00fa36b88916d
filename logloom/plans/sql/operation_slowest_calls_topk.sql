SELECT CAST(gmt_create AS DATE) AS day, coalesce(operation, '空操作') AS operation,
       CAST(row_number() OVER w AS INTEGER) AS position, id, coalesce(time, 0) AS time,
       user_id, username, method, params, gmt_create
FROM sys_log
WHERE gmt_create IS NOT NULL
WINDOW w AS (PARTITION BY CAST(gmt_create AS DATE), coalesce(operation, '空操作') ORDER BY coalesce(time, 0) DESC, id)
QUALIFY row_number() OVER w <= 10

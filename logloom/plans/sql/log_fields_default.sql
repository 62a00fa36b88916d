-- Each access-log row with a named operation and a zero for a missing duration.
SELECT id, coalesce(operation, '空操作') AS operation, coalesce(time, 0) AS time, type
FROM sys_log

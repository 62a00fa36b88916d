-- Unpacked records reduced to the earliest delivered copy per non-null id.
WITH m AS (
  SELECT topic, kafka_partition, msg_offset, msg_ts, CAST(CAST(value AS JSON) AS JSON[]) AS arr
  FROM log_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'ARRAY'
), ok AS (
  SELECT * FROM m WHERE len(arr) = 0 OR list_bool_and(list_transform(arr, lambda x: coalesce(json_type(x) = 'OBJECT', false)))
), e AS (
  SELECT kafka_partition, msg_offset, msg_ts, unnest(arr) AS x, unnest(range(len(arr))) AS pos FROM ok
), r AS (
  SELECT kafka_partition, msg_offset, msg_ts, CAST(pos AS INTEGER) AS pos,
         TRY_CAST(x->>'id' AS BIGINT) AS id, TRY_CAST(x->>'userId' AS BIGINT) AS user_id,
         x->>'username' AS username, x->>'operation' AS operation, TRY_CAST(x->>'time' AS INTEGER) AS time,
         x->>'method' AS method, x->>'params' AS params, x->>'ip' AS ip,
         epoch_ms(TRY_CAST(x->>'gmtCreate' AS BIGINT)) AS gmt_create, TRY_CAST(x->>'type' AS INTEGER) AS type
  FROM e
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_ts, kafka_partition, msg_offset, pos) AS rn FROM r
)
SELECT kafka_partition, msg_offset, pos, id, user_id, username, operation, time, method, params, ip, gmt_create, type
FROM ranked WHERE id IS NULL OR rn = 1

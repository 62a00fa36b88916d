-- One typed metric row per element, lable_* keys preferred over label_* keys.
WITH m AS (
  SELECT kafka_partition, msg_offset, CAST(CAST(value AS JSON) AS JSON[]) AS arr
  FROM label_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'ARRAY'
), ok AS (
  SELECT * FROM m WHERE len(arr) = 0 OR list_bool_and(list_transform(arr, lambda x: coalesce(json_type(x) = 'OBJECT', false)))
), e AS (
  SELECT kafka_partition, msg_offset, unnest(arr) AS x, unnest(range(len(arr))) AS pos FROM ok
)
SELECT kafka_partition, msg_offset, CAST(pos AS INTEGER) AS pos, x->>'goods_sn' AS sku,
       x->>'bu_code' AS bu_code, x->>'bu_name' AS bu_name,
       CASE WHEN json_exists(x, '$.lable_code') THEN x->>'lable_code' ELSE x->>'label_code' END AS label_code,
       CASE WHEN json_exists(x, '$.lable_name') THEN x->>'lable_name' ELSE x->>'label_name' END AS label_name,
       TRY_CAST(CASE WHEN json_exists(x, '$.lable_value') THEN x->>'lable_value' ELSE x->>'label_value' END AS DOUBLE) AS label_value,
       TRY_CAST(x->>'type' AS INTEGER) AS route
FROM e

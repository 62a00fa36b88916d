-- Running count per token over token occurrences in (line_id, pos) order.
WITH parts AS (
  SELECT line_id, list_filter(string_split(value, '：'), lambda t: t <> '') AS toks FROM text_lines WHERE value IS NOT NULL
), occ AS (
  SELECT line_id, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM parts
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, token,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS running_count
FROM occ

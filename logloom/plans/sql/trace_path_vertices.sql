-- Vertex ids between the first '(' and the next ')' of each dotted path segment, with distinct paths per id.
WITH s AS (
  SELECT path_id, unnest(string_split(path, '.')) AS seg FROM trace_paths WHERE path IS NOT NULL
)
SELECT regexp_extract(seg, '^[^(]*\(([^)]*)\)', 1) AS vertex, count(DISTINCT path_id) AS paths
FROM s WHERE regexp_matches(seg, '\([^)]*\)') GROUP BY 1

-- Staged rows with camel-case names, edge-trimmed text, '' for null and codes padded to 8.
WITH t AS (
  SELECT row_no, batch_name,
         coalesce(regexp_replace(goods_code, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS code,
         coalesce(regexp_replace(goods_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS name
  FROM import_rows
)
SELECT row_no AS rowNo, batch_name AS batchName,
       CASE WHEN code = '' OR length(code) >= 8 THEN code ELSE lpad(code, 8, '0') END AS goodsCode,
       name AS goodsName
FROM t

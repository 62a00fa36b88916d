-- Rules of tag 101 with the tag's business unit and position by (rule_order, id).
SELECT r.id AS rule_id, r.source_id, r.name, r.code, t.bu_code, r.rule_content_sql_list, r.rule_order,
       CAST(row_number() OVER (PARTITION BY r.source_id ORDER BY r.rule_order, r.id) AS INTEGER) AS position
FROM compute_rule r LEFT JOIN tags_info t ON r.source_id = t.id
WHERE r.source_id = 101

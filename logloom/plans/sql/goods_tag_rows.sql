-- Tag records per metric row of 2026-03-31; only single-metric rules can match a row.
WITH d AS (SELECT * FROM goods_label WHERE the_date_cd = '20260331'),
hits AS (
  SELECT goods_sn, bu_code, bu_name, label_value, '重点款' AS rule_name, 'WAFGMSDB' AS code FROM d
  WHERE (label_name = 'sales_rank_pct' AND label_value > 0 AND label_value <= 0.30) OR (label_name = 'sales_amt_30d' AND label_value >= 10000)
  UNION ALL
  SELECT goods_sn, bu_code, bu_name, label_value, '热销款', '8TRIMPID' FROM d
  WHERE (label_name = 'sales_rank_pct' AND label_value > 0.30 AND label_value <= 0.50) OR (label_name = 'sales_amt_30d' AND label_value >= 4000)
  UNION ALL
  SELECT goods_sn, bu_code, bu_name, label_value, '新品', 'AEH0SUJT' FROM d
  WHERE label_name = 'days_listed' AND label_value > -1 AND label_value <= 90
)
SELECT goods_sn AS sku, bu_code, bu_name, rule_name, code, '20260331' AS the_date_cd, label_value FROM hits

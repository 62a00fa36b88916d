-- Rules per product on 2026-03-31, where a comparison holds if any of the product's rows satisfies it.
WITH d AS (SELECT * FROM goods_label WHERE the_date_cd = '20260331'),
f AS (
  SELECT goods_id,
    coalesce(bool_or(label_name = 'sales_rank_pct' AND label_value > 0), false) AS rank_gt0,
    coalesce(bool_or(label_name = 'sales_rank_pct' AND label_value <= 0.30), false) AS rank_le30,
    coalesce(bool_or(label_name = 'sales_rank_pct' AND label_value > 0.30), false) AS rank_gt30,
    coalesce(bool_or(label_name = 'sales_rank_pct' AND label_value <= 0.50), false) AS rank_le50,
    coalesce(bool_or(label_name = 'sales_amt_30d' AND label_value >= 10000), false) AS amt_ge10000,
    coalesce(bool_or(label_name = 'sales_amt_30d' AND label_value >= 4000), false) AS amt_ge4000,
    coalesce(bool_or(label_name = 'sales_amt_30d' AND label_value > 0), false) AS amt_gt0,
    coalesce(bool_or(label_name = 'stock_qty' AND label_value > 0), false) AS stock_gt0,
    coalesce(bool_or(label_name = 'stock_qty' AND label_value = 0), false) AS stock_eq0,
    coalesce(bool_or(label_name = 'days_listed' AND label_value = -1), false) AS days_eqm1,
    coalesce(bool_or(label_name = 'days_listed' AND label_value > -1), false) AS days_gtm1,
    coalesce(bool_or(label_name = 'days_listed' AND label_value <= 90), false) AS days_le90,
    coalesce(bool_or(label_name = 'days_listed' AND label_value > 90), false) AS days_gt90,
    coalesce(bool_or(label_name = 'avg_stock_age' AND label_value > 30), false) AS age_gt30,
    coalesce(bool_or(label_name = 'sales_qty_30d' AND label_value > 0), false) AS qty_gt0,
    coalesce(bool_or(label_name = 'sales_qty_30d' AND label_value = 0), false) AS qty_eq0,
    coalesce(bool_or(label_name = 'turnover_days' AND label_value > 90), false) AS turn_gt90
  FROM d GROUP BY goods_id
)
SELECT goods_id, 0 AS rule_no, 'WAFGMSDB' AS code FROM f WHERE (rank_gt0 AND rank_le30) OR amt_ge10000
UNION ALL SELECT goods_id, 1, '8TRIMPID' FROM f WHERE (rank_gt30 AND rank_le50) OR amt_ge4000
UNION ALL SELECT goods_id, 2, 'XTFVYNY9' FROM f WHERE (stock_gt0 OR amt_gt0) AND days_eqm1
UNION ALL SELECT goods_id, 3, 'AEH0SUJT' FROM f WHERE days_gtm1 AND days_le90
UNION ALL SELECT goods_id, 4, '0QL6ZII4' FROM f WHERE age_gt30 AND qty_gt0 AND turn_gt90 AND days_gt90
UNION ALL SELECT goods_id, 5, '7NIALQDC' FROM f WHERE age_gt30 AND qty_eq0 AND days_gt90
UNION ALL SELECT goods_id, 6, 'U3AASTBF' FROM f WHERE days_gt90 AND (amt_gt0 OR stock_gt0)
UNION ALL SELECT goods_id, 7, 'QETC8DOT' FROM f WHERE qty_eq0 AND stock_eq0

WITH metrics AS (
  SELECT unnest(['sales_rank_pct', 'sales_amt_30d', 'sales_qty_30d', 'stock_qty', 'days_listed', 'avg_stock_age',
                 'turnover_days']) AS metric
), days AS (
  SELECT the_date_cd, count(DISTINCT goods_id) AS products FROM goods_label GROUP BY the_date_cd
), own AS (
  SELECT the_date_cd, label_name AS metric, count(*) AS rows, count(DISTINCT goods_id) AS products,
         count(*) - count(label_value) AS null_values FROM goods_label GROUP BY ALL
), different AS (
  SELECT the_date_cd, label_name AS metric, count(*) AS n FROM (SELECT DISTINCT * FROM goods_label) GROUP BY ALL
), conflicts AS (
  SELECT the_date_cd, metric, count(*) AS n
  FROM (SELECT the_date_cd, label_name AS metric, goods_id FROM goods_label
        GROUP BY ALL HAVING count(DISTINCT label_value) > 1) GROUP BY ALL
), misnamed AS (
  SELECT the_date_cd, lower(trim(label_name)) AS metric, count(*) AS n FROM goods_label
  WHERE label_name <> lower(trim(label_name)) GROUP BY ALL
)
SELECT d.the_date_cd, m.metric, coalesce(o.rows, 0) AS rows, d.products - coalesce(o.products, 0) AS missing,
       coalesce(o.null_values, 0) AS null_values, coalesce(o.rows - f.n, 0) AS repeated,
       coalesce(c.n, 0) AS conflicting, coalesce(x.n, 0) AS misnamed
FROM days d CROSS JOIN metrics m
LEFT JOIN own o USING (the_date_cd, metric)
LEFT JOIN different f USING (the_date_cd, metric)
LEFT JOIN conflicts c USING (the_date_cd, metric)
LEFT JOIN misnamed x USING (the_date_cd, metric)

-- One wide row per product and day: largest value per known metric, row counts.
SELECT goods_id, the_date_cd,
       max(label_value) FILTER (WHERE label_name = 'sales_rank_pct') AS sales_rank_pct,
       max(label_value) FILTER (WHERE label_name = 'sales_amt_30d') AS sales_amt_30d,
       max(label_value) FILTER (WHERE label_name = 'sales_qty_30d') AS sales_qty_30d,
       max(label_value) FILTER (WHERE label_name = 'stock_qty') AS stock_qty,
       max(label_value) FILTER (WHERE label_name = 'days_listed') AS days_listed,
       max(label_value) FILTER (WHERE label_name = 'avg_stock_age') AS avg_stock_age,
       max(label_value) FILTER (WHERE label_name = 'turnover_days') AS turnover_days,
       count(*) AS n_rows,
       count(*) FILTER (WHERE label_name NOT IN ('sales_rank_pct', 'sales_amt_30d', 'sales_qty_30d', 'stock_qty',
                                                 'days_listed', 'avg_stock_age', 'turnover_days')) AS unknown_rows
FROM goods_label GROUP BY goods_id, the_date_cd

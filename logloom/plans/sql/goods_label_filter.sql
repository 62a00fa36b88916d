-- Metric rows for new products: days listed in (-1, 90].
SELECT * FROM goods_label WHERE label_value <= 90 AND label_value > -1 AND label_name = 'days_listed'

-- Running quantity total and sale count per category in sale_id order.
SELECT sale_id, category,
       CAST(coalesce(sum(qty) OVER w, 0) AS BIGINT) AS running_total,
       count(*) OVER w AS running_rows
FROM category_sale WINDOW w AS (PARTITION BY category ORDER BY sale_id ROWS UNBOUNDED PRECEDING)

WITH sold AS (
  SELECT CAST(ts AS DATE) AS day, category, count(*) AS sales, coalesce(sum(qty), 0) AS qty
  FROM category_sale WHERE CAST(ts AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31' GROUP BY ALL
), grid AS (
  SELECT CAST(day AS DATE) AS day, category
  FROM range(DATE '2026-03-01', DATE '2026-04-01', INTERVAL 1 DAY) AS days(day), (SELECT DISTINCT category FROM sold)
)
SELECT grid.day, grid.category, CAST(coalesce(sales, 0) AS BIGINT) AS sales, CAST(coalesce(qty, 0) AS BIGINT) AS qty,
       CAST(sum(coalesce(qty, 0)) OVER (PARTITION BY grid.category ORDER BY grid.day) AS BIGINT) AS qty_to_date
FROM grid LEFT JOIN sold ON grid.day = sold.day AND grid.category IS NOT DISTINCT FROM sold.category

-- Rows of the day before 2026-04-01.
SELECT * FROM goods_label WHERE the_date_cd = '20260331'

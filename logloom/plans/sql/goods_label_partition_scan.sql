-- Selected columns of the 2026-03-31 partition.
SELECT goods_id, goods_sn, bu_code, label_name, label_value, the_date_cd FROM goods_label WHERE the_date_cd = '20260331'

-- Amount, units, distinct orders and buyers for every subset of day, province, brand and category.
WITH {routed_orders},
{order_wide_rows},
lines AS (SELECT *, CAST(create_time AS DATE) AS day FROM order_wide_rows)
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, CASE WHEN grouping(province_id) = 0 THEN 'province_id' END,
        CASE WHEN grouping(tm_id) = 0 THEN 'tm_id' END, CASE WHEN grouping(category3_id) = 0 THEN 'category3_id' END) AS dims,
    day, province_id, tm_id, category3_id,
    CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS amount, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS units,
    count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers
FROM lines
GROUP BY CUBE (day, province_id, tm_id, category3_id)
HAVING count(*) > 0

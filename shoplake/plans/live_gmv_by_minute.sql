-- Ordered amount, order lines and distinct orders per minute of order time.
WITH {routed_orders},
{order_wide_rows}
SELECT epoch_ms(CAST(floor(epoch_ms(create_time) / 60000) * 60000 AS BIGINT)) AS stt,
    epoch_ms(CAST(floor(epoch_ms(create_time) / 60000) * 60000 AS BIGINT) + 60000) AS edt,
    CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS amount, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM order_wide_rows
WHERE create_time IS NOT NULL
GROUP BY 1, 2

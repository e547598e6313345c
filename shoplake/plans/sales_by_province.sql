-- Ordered amount per province on 2024-03-06 (UTC).
WITH {routed_orders},
{order_wide_rows}
SELECT province_id, province_name, CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS order_amount
FROM order_wide_rows
WHERE create_time >= TIMESTAMP '2024-03-06 00:00:00' AND create_time < TIMESTAMP '2024-03-07 00:00:00'
GROUP BY province_id, province_name

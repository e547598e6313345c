-- Gross merchandise value of 2024-03-06 (UTC): every joined order line's amount, paid or not.
WITH {routed_orders}
SELECT CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(38, 2)) AS gmv
FROM joined_lines
WHERE create_time >= TIMESTAMP '2024-03-06 00:00:00' AND create_time < TIMESTAMP '2024-03-07 00:00:00'

-- The five brand names with the largest ordered amount on 2024-03-06 (UTC).
WITH {routed_orders},
{order_wide_rows},
day_rows AS (
    SELECT * FROM order_wide_rows
    WHERE create_time >= TIMESTAMP '2024-03-06 00:00:00' AND create_time < TIMESTAMP '2024-03-07 00:00:00'
),
grouped AS (SELECT tm_name, CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS order_amount FROM day_rows GROUP BY tm_name)
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC, tm_name ASC NULLS LAST) AS INTEGER) AS rank, tm_name, order_amount
FROM grouped
ORDER BY rank
LIMIT 5

-- The ten product families with the largest ordered amount on 2024-03-06 (UTC), with order counts
-- summed over per-SKU, per-10-second-window distinct orders.
WITH {routed_orders},
{order_wide_rows},
day_rows AS (
    SELECT *, floor(epoch_ms(create_time) / 10000) AS w FROM order_wide_rows
    WHERE create_time >= TIMESTAMP '2024-03-06 00:00:00' AND create_time < TIMESTAMP '2024-03-07 00:00:00'
),
per_sku_window AS (
    SELECT w, sku_id, any_value(spu_id) AS spu_id, any_value(spu_name) AS spu_name,
        sum(split_total_amount) AS amount, count(DISTINCT order_id) AS orders
    FROM day_rows WHERE sku_id IS NOT NULL GROUP BY w, sku_id
),
grouped AS (
    SELECT spu_id, spu_name, CAST(sum(amount) AS DECIMAL(38, 2)) AS order_amount, sum(orders)::BIGINT AS order_ct
    FROM per_sku_window GROUP BY spu_id, spu_name
)
SELECT CAST(row_number() OVER (ORDER BY order_amount DESC, spu_id ASC NULLS LAST) AS INTEGER) AS rank,
    spu_id, spu_name, order_amount, order_ct
FROM grouped
ORDER BY rank
LIMIT 10

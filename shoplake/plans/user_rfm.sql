-- Per buyer: last order time, whole days from it to 2024-03-11 00:00 UTC, distinct orders, summed amounts.
WITH {routed_orders}
SELECT user_id, max(create_time) AS last_order_time,
    CAST(floor((epoch_ms(TIMESTAMP '2024-03-11 00:00:00') - epoch_ms(max(create_time))) / 86400000) AS INTEGER) AS recency_days,
    count(DISTINCT id) AS frequency,
    CAST(sum(total_amount) AS DECIMAL(38, 2)) AS monetary
FROM orders
WHERE user_id IS NOT NULL
GROUP BY user_id

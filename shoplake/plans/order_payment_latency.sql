-- Per paid order: creation time, first payment time, the latency in ms and the number of payments.
WITH {routed_orders},
paid AS (SELECT order_id, min(create_time) AS payment_time, count(*) AS payments FROM payments GROUP BY order_id)
SELECT o.id AS order_id, o.create_time AS order_time, p.payment_time,
    epoch_ms(p.payment_time) - epoch_ms(o.create_time) AS latency_ms, p.payments
FROM orders o JOIN paid p ON p.order_id = o.id

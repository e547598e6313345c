-- Payments with no order line created from 15 minutes before to 5 seconds after them, with the reason.
WITH {routed_orders},
matched AS (
    SELECT DISTINCT p.id
    FROM payments p JOIN joined_lines j ON j.order_id = p.order_id
        AND j.create_time BETWEEN p.create_time - INTERVAL 15 MINUTE AND p.create_time + INTERVAL 5 SECOND
)
SELECT p.id AS payment_id, p.order_id, p.create_time AS payment_time,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM orders o WHERE o.id = p.order_id) THEN 'no_order'
        WHEN NOT EXISTS (SELECT 1 FROM joined_lines j WHERE j.order_id = p.order_id) THEN 'no_order_lines'
        ELSE 'out_of_range'
    END AS reason
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.id = p.id)

-- Order lines with no header within 5 seconds, with their offset from the header.
WITH {routed_orders},
headers AS (SELECT id AS order_id, min(create_time) AS header_time FROM orders GROUP BY id)
SELECT l.id AS detail_id, l.order_id, l.create_time AS line_time, h.header_time,
    epoch_ms(l.create_time) - epoch_ms(h.header_time) AS offset_ms
FROM order_lines l LEFT JOIN headers h USING (order_id)
WHERE NOT EXISTS (SELECT 1 FROM joined_lines j WHERE j.detail_id = l.id)

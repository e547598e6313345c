-- Per UTC day of cart adds: carts, and those followed within a day by an order line of the same SKU and user.
WITH {routed_orders},
{order_wide_rows},
carts AS (
    SELECT
        CASE WHEN list_contains(listed, 'user_id') THEN TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) END AS user_id,
        CASE WHEN list_contains(listed, 'sku_id') THEN TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) END AS sku_id,
        CASE WHEN list_contains(listed, 'create_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.create_time') AS BIGINT)) END AS create_time
    FROM facts WHERE sink_table = 'dwd_cart_info'
),
flagged AS (
    SELECT CAST(c.create_time AS DATE) AS day,
        EXISTS (SELECT 1 FROM order_wide_rows o WHERE o.user_id = c.user_id AND o.sku_id = c.sku_id
                AND o.create_time BETWEEN c.create_time AND c.create_time + INTERVAL 24 HOUR) AS converted
    FROM carts c WHERE c.create_time IS NOT NULL
)
SELECT day, count(*) AS carts, count(*) FILTER (WHERE converted) AS converted,
    count(*) - count(*) FILTER (WHERE converted) AS abandoned,
    count(*) FILTER (WHERE converted) / count(*) AS conversion
FROM flagged
GROUP BY day

-- Per brand: ordered amount of order-wide rows against refunded amount (refunds by their SKU's brand).
WITH {routed_orders},
{order_wide_rows},
refunds AS (
    SELECT
        CASE WHEN list_contains(listed, 'sku_id') THEN TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) END AS sku_id,
        CASE WHEN list_contains(listed, 'refund_amount') THEN TRY_CAST(json_extract_string(after, '$.refund_amount') AS DECIMAL(16, 2)) END AS refund_amount
    FROM facts WHERE sink_table = 'dwd_order_refund_info'
),
amounts AS (
    SELECT tm_id, split_total_amount AS ordered, CAST(NULL AS DECIMAL(16, 2)) AS refunded FROM order_wide_rows
    UNION ALL
    SELECT sku.tm_id, NULL, r.refund_amount FROM refunds r LEFT JOIN sku ON sku.id = r.sku_id
),
grouped AS (
    SELECT tm_id, CAST(coalesce(sum(ordered), 0) AS DECIMAL(38, 2)) AS ordered,
        CAST(coalesce(sum(refunded), 0) AS DECIMAL(38, 2)) AS refunded
    FROM amounts GROUP BY tm_id
)
SELECT g.tm_id, tm.tm_name, g.ordered, g.refunded,
    CASE WHEN g.ordered <> 0 THEN CAST(g.refunded AS DOUBLE) / CAST(g.ordered AS DOUBLE) END AS refund_rate
FROM grouped g LEFT JOIN tm ON tm.id = g.tm_id

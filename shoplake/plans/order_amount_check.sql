-- Order headers whose amounts disagree with all their lines (or that have no lines).
WITH {routed_orders},
headers AS (
    SELECT
        CASE WHEN list_contains(listed, 'id') THEN TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS order_id,
        CASE WHEN list_contains(listed, 'original_total_amount') THEN TRY_CAST(json_extract_string(after, '$.original_total_amount') AS DECIMAL(16, 2)) END AS original_total_amount,
        CASE WHEN list_contains(listed, 'total_amount') THEN TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16, 2)) END AS total_amount,
        CASE WHEN list_contains(listed, 'feight_fee') THEN TRY_CAST(json_extract_string(after, '$.feight_fee') AS DECIMAL(16, 2)) END AS feight_fee
    FROM facts WHERE sink_table = 'dwd_order_info'
),
detail AS (
    SELECT
        CASE WHEN list_contains(listed, 'order_id') THEN TRY_CAST(json_extract_string(after, '$.order_id') AS BIGINT) END AS order_id,
        CASE WHEN list_contains(listed, 'order_price') THEN TRY_CAST(json_extract_string(after, '$.order_price') AS DECIMAL(16, 2)) END AS order_price,
        CASE WHEN list_contains(listed, 'sku_num') THEN TRY_CAST(json_extract_string(after, '$.sku_num') AS BIGINT) END AS sku_num,
        CASE WHEN list_contains(listed, 'split_total_amount') THEN TRY_CAST(json_extract_string(after, '$.split_total_amount') AS DECIMAL(16, 2)) END AS split_total_amount
    FROM facts WHERE sink_table = 'dwd_order_detail'
),
sums AS (
    SELECT order_id, count(*) AS line_count, CAST(sum(order_price * sku_num) AS DECIMAL(38, 2)) AS lines_gross,
        CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS lines_split
    FROM detail GROUP BY order_id
),
joined AS (
    SELECT h.order_id, coalesce(s.line_count, 0) AS line_count, h.original_total_amount, s.lines_gross,
        CAST(h.total_amount - h.feight_fee AS DECIMAL(17, 2)) AS expected_split, s.lines_split
    FROM headers h LEFT JOIN sums s ON s.order_id = h.order_id
)
SELECT * FROM joined
WHERE line_count = 0 OR lines_gross IS DISTINCT FROM original_total_amount OR lines_split IS DISTINCT FROM expected_split

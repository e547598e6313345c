-- Comments and the share of good ones ('1201') per product family of the comment's SKU.
WITH {routed_orders},
{order_wide_rows},
comments AS (
    SELECT
        CASE WHEN list_contains(listed, 'sku_id') THEN TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) END AS sku_id,
        CASE WHEN list_contains(listed, 'appraise') THEN json_extract_string(after, '$.appraise') END AS appraise
    FROM facts WHERE sink_table = 'dwd_comment_info'
),
grouped AS (
    SELECT sku.spu_id, count(*) AS comments, count(*) FILTER (WHERE c.appraise = '1201') AS good_comments
    FROM comments c LEFT JOIN sku ON sku.id = c.sku_id
    GROUP BY sku.spu_id
)
SELECT g.spu_id, spu.spu_name, g.comments, g.good_comments,
    CAST(g.good_comments AS DOUBLE) / CAST(g.comments AS DOUBLE) AS good_rate
FROM grouped g LEFT JOIN spu ON spu.id = g.spu_id

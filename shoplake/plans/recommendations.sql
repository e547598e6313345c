-- Ten products for each user with the largest summed similarity to those that the user viewed or ordered.
WITH {log_records},
{routed_orders},
{order_wide_rows},
wanted AS (
    SELECT DISTINCT user_id, sku_id FROM (
        SELECT CASE WHEN regexp_full_match(uid, '-?[0-9]+') THEN TRY_CAST(uid AS BIGINT) END AS user_id,
            CASE WHEN regexp_full_match(item, '-?[0-9]+') THEN TRY_CAST(item AS BIGINT) END AS sku_id
        FROM records WHERE kind = 'page' AND page_id = 'good_detail' AND item_type = 'sku_id'
        UNION ALL
        SELECT user_id, sku_id FROM order_wide_rows
    ) WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
),
sizes AS (SELECT sku_id, count(*) AS users FROM wanted GROUP BY sku_id),
shared AS (
    SELECT a.sku_id, b.sku_id AS other, count(*) AS users
    FROM wanted a JOIN wanted b ON a.user_id = b.user_id AND a.sku_id <> b.sku_id GROUP BY 1, 2
),
similar_skus AS (
    SELECT s.sku_id, s.other,
        (2000000 * s.users + a.users + b.users - s.users) // (2 * (a.users + b.users - s.users)) AS millionths
    FROM shared s JOIN sizes a ON a.sku_id = s.sku_id JOIN sizes b ON b.sku_id = s.other
),
scored AS (
    SELECT w.user_id, s.other AS sku_id, sum(s.millionths) AS millionths
    FROM wanted w JOIN similar_skus s ON s.sku_id = w.sku_id
    WHERE NOT EXISTS (SELECT 1 FROM wanted x WHERE x.user_id = w.user_id AND x.sku_id = s.other)
    GROUP BY 1, 2
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY millionths DESC, sku_id) AS INTEGER) AS rank, sku_id,
    CAST(CAST(millionths AS DECIMAL(20, 0)) * 0.000001 AS DECIMAL(20, 6)) AS score
FROM scored
QUALIFY rank <= 10

-- Dimension keys that order-wide rows reference but the final dimension state lacks.
WITH {routed_orders},
{order_wide_rows},
present AS (SELECT DISTINCT sink_table, id FROM dim_cells),
refs AS (
    SELECT 'user' AS dimension, 'dim_user_info' AS tbl, CAST(user_id AS VARCHAR) AS key_value FROM order_wide_rows WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'province', 'dim_base_province', CAST(province_id AS VARCHAR) FROM order_wide_rows WHERE province_id IS NOT NULL
    UNION ALL
    SELECT 'sku', 'dim_sku_info', CAST(sku_id AS VARCHAR) FROM order_wide_rows WHERE sku_id IS NOT NULL
)
SELECT dimension, key_value, count(*) AS fact_rows
FROM refs r
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.sink_table = r.tbl AND p.id = r.key_value)
GROUP BY dimension, key_value

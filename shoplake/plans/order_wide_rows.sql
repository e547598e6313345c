-- Shared definition (DuckDB): order-wide rows (lines joined to headers within 5 s, with dimension
-- attributes from the final dimension state). Used as {order_wide_rows}.
h AS (
    SELECT
        CASE WHEN list_contains(listed, 'id') THEN TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS id,
        CASE WHEN list_contains(listed, 'user_id') THEN TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) END AS user_id,
        CASE WHEN list_contains(listed, 'order_status') THEN json_extract_string(after, '$.order_status') END AS order_status,
        CASE WHEN list_contains(listed, 'total_amount') THEN TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16, 2)) END AS total_amount,
        CASE WHEN list_contains(listed, 'activity_reduce_amount') THEN TRY_CAST(json_extract_string(after, '$.activity_reduce_amount') AS DECIMAL(16, 2)) END AS activity_reduce_amount,
        CASE WHEN list_contains(listed, 'coupon_reduce_amount') THEN TRY_CAST(json_extract_string(after, '$.coupon_reduce_amount') AS DECIMAL(16, 2)) END AS coupon_reduce_amount,
        CASE WHEN list_contains(listed, 'original_total_amount') THEN TRY_CAST(json_extract_string(after, '$.original_total_amount') AS DECIMAL(16, 2)) END AS original_total_amount,
        CASE WHEN list_contains(listed, 'feight_fee') THEN TRY_CAST(json_extract_string(after, '$.feight_fee') AS DECIMAL(16, 2)) END AS feight_fee,
        CASE WHEN list_contains(listed, 'expire_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.expire_time') AS BIGINT)) END AS expire_time,
        CASE WHEN list_contains(listed, 'operate_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.operate_time') AS BIGINT)) END AS operate_time,
        CASE WHEN list_contains(listed, 'create_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.create_time') AS BIGINT)) END AS create_time,
        CASE WHEN list_contains(listed, 'province_id') THEN TRY_CAST(json_extract_string(after, '$.province_id') AS BIGINT) END AS province_id
    FROM facts WHERE sink_table = 'dwd_order_info'
),
l AS (
    SELECT
        CASE WHEN list_contains(listed, 'id') THEN TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS id,
        CASE WHEN list_contains(listed, 'order_id') THEN TRY_CAST(json_extract_string(after, '$.order_id') AS BIGINT) END AS order_id,
        CASE WHEN list_contains(listed, 'sku_id') THEN TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) END AS sku_id,
        CASE WHEN list_contains(listed, 'sku_name') THEN json_extract_string(after, '$.sku_name') END AS sku_name,
        CASE WHEN list_contains(listed, 'order_price') THEN TRY_CAST(json_extract_string(after, '$.order_price') AS DECIMAL(16, 2)) END AS order_price,
        CASE WHEN list_contains(listed, 'sku_num') THEN TRY_CAST(json_extract_string(after, '$.sku_num') AS BIGINT) END AS sku_num,
        CASE WHEN list_contains(listed, 'split_total_amount') THEN TRY_CAST(json_extract_string(after, '$.split_total_amount') AS DECIMAL(16, 2)) END AS split_total_amount,
        CASE WHEN list_contains(listed, 'split_activity_amount') THEN TRY_CAST(json_extract_string(after, '$.split_activity_amount') AS DECIMAL(16, 2)) END AS split_activity_amount,
        CASE WHEN list_contains(listed, 'split_coupon_amount') THEN TRY_CAST(json_extract_string(after, '$.split_coupon_amount') AS DECIMAL(16, 2)) END AS split_coupon_amount,
        CASE WHEN list_contains(listed, 'create_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.create_time') AS BIGINT)) END AS create_time
    FROM facts WHERE sink_table = 'dwd_order_detail'
),
dim AS (
    SELECT sink_table, TRY_CAST(id AS BIGINT) AS id, map_from_entries(list(struct_pack(k := k, v := v))) AS m
    FROM dim_cells GROUP BY sink_table, id
),
province AS (SELECT id, m['name'] AS name, m['area_code'] AS area_code, m['iso_code'] AS iso_code, m['iso_3166_2'] AS iso_3166_2 FROM dim WHERE sink_table = 'dim_base_province'),
usr AS (SELECT id, m['gender'] AS gender, TRY_CAST(m['birthday'] AS BIGINT) AS birthday FROM dim WHERE sink_table = 'dim_user_info'),
sku AS (SELECT id, m['sku_name'] AS sku_name, TRY_CAST(m['spu_id'] AS BIGINT) AS spu_id, TRY_CAST(m['tm_id'] AS BIGINT) AS tm_id,
        TRY_CAST(m['category3_id'] AS BIGINT) AS category3_id FROM dim WHERE sink_table = 'dim_sku_info'),
spu AS (SELECT id, m['spu_name'] AS spu_name FROM dim WHERE sink_table = 'dim_spu_info'),
tm AS (SELECT id, m['tm_name'] AS tm_name FROM dim WHERE sink_table = 'dim_base_trademark'),
cat AS (SELECT id, m['name'] AS category3_name FROM dim WHERE sink_table = 'dim_base_category3'),
order_wide_rows AS (
    SELECT l.id AS detail_id, l.order_id, h.user_id, l.sku_id, coalesce(sku.sku_name, l.sku_name) AS sku_name, l.order_price,
    l.sku_num, l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
    CAST(NULL AS DECIMAL(16, 2)) AS split_feight_fee, h.order_status, h.total_amount, h.activity_reduce_amount,
    h.coupon_reduce_amount, h.original_total_amount, h.feight_fee, h.expire_time, h.operate_time, h.create_time,
    strftime(h.create_time, '%Y-%m-%d') AS create_date, strftime(h.create_time, '%H') AS create_hour, h.province_id,
    province.name AS province_name, province.area_code AS province_area_code, province.iso_code AS province_iso_code,
    province.iso_3166_2 AS province_3166_2_code,
    CAST(floor(date_diff('day', DATE '1970-01-01' + CAST(usr.birthday AS INTEGER), DATE '2024-03-11') / 365) AS INTEGER) AS user_age,
    usr.gender AS user_gender, sku.spu_id, spu.spu_name, sku.tm_id, tm.tm_name, sku.category3_id, cat.category3_name
FROM h JOIN l ON l.order_id = h.id
    AND l.create_time BETWEEN h.create_time - INTERVAL 5 SECOND AND h.create_time + INTERVAL 5 SECOND
LEFT JOIN province ON province.id = h.province_id
LEFT JOIN usr ON usr.id = h.user_id
LEFT JOIN sku ON sku.id = l.sku_id
LEFT JOIN spu ON spu.id = sku.spu_id
LEFT JOIN tm ON tm.id = sku.tm_id
LEFT JOIN cat ON cat.id = sku.category3_id
)

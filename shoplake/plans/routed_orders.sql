-- Shared definition (DuckDB): typed fact rows of the order and payment streams, routed by the rule
-- version live at each change's commit time, keeping only the rule's listed columns. Used as {routed_orders}.
envelopes AS (
    SELECT DISTINCT seq, commit_time, split_part(topic, '.', 3) AS table_name,
        CASE WHEN lower(op) IN ('create', 'read') THEN 'insert' ELSE lower(op) END AS type, after
    FROM db_changes
),
live AS (
    SELECT e.*, (
        SELECT r.seq FROM route_rules r
        WHERE r.source_table = e.table_name AND r.operate_type = e.type AND r.commit_time <= e.commit_time
        ORDER BY r.commit_time DESC, r.seq DESC LIMIT 1) AS rule_seq
    FROM envelopes e
    WHERE e.type <> 'delete'
),
facts AS (
    SELECT l.seq, r.sink_table, l.after, string_split(r.sink_columns, ',') AS listed
    FROM live l JOIN route_rules r ON r.seq = l.rule_seq
    WHERE r.op <> 'DELETE' AND r.sink_type = 'kafka'
),
orders AS (
    SELECT
        CASE WHEN list_contains(listed, 'id') THEN TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS id,
        CASE WHEN list_contains(listed, 'user_id') THEN TRY_CAST(json_extract_string(after, '$.user_id') AS BIGINT) END AS user_id,
        CASE WHEN list_contains(listed, 'create_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.create_time') AS BIGINT)) END AS create_time,
        CASE WHEN list_contains(listed, 'total_amount') THEN TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16, 2)) END AS total_amount,
        CASE WHEN list_contains(listed, 'province_id') THEN TRY_CAST(json_extract_string(after, '$.province_id') AS BIGINT) END AS province_id
    FROM facts WHERE sink_table = 'dwd_order_info'
),
payments AS (
    SELECT
        CASE WHEN list_contains(listed, 'id') THEN TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS id,
        CASE WHEN list_contains(listed, 'order_id') THEN TRY_CAST(json_extract_string(after, '$.order_id') AS BIGINT) END AS order_id,
        CASE WHEN list_contains(listed, 'create_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.create_time') AS BIGINT)) END AS create_time
    FROM facts WHERE sink_table = 'dwd_payment_info'
),
order_lines AS (
    SELECT
        CASE WHEN list_contains(listed, 'id') THEN TRY_CAST(json_extract_string(after, '$.id') AS BIGINT) END AS id,
        CASE WHEN list_contains(listed, 'order_id') THEN TRY_CAST(json_extract_string(after, '$.order_id') AS BIGINT) END AS order_id,
        CASE WHEN list_contains(listed, 'create_time') THEN epoch_ms(TRY_CAST(json_extract_string(after, '$.create_time') AS BIGINT)) END AS create_time,
        CASE WHEN list_contains(listed, 'split_total_amount') THEN TRY_CAST(json_extract_string(after, '$.split_total_amount') AS DECIMAL(16, 2)) END AS split_total_amount
    FROM facts WHERE sink_table = 'dwd_order_detail'
),
joined_lines AS (
    SELECT l.id AS detail_id, l.order_id, l.split_total_amount, o.create_time, o.province_id
    FROM orders o JOIN order_lines l ON l.order_id = o.id
        AND l.create_time BETWEEN o.create_time - INTERVAL 5 SECOND AND o.create_time + INTERVAL 5 SECOND
),
dim_rows AS (
    SELECT l.seq, r.sink_table, l.after, string_split(r.sink_columns, ',') AS listed, coalesce(r.sink_pk, 'id') AS pk
    FROM live l JOIN route_rules r ON r.seq = l.rule_seq
    WHERE r.op <> 'DELETE' AND r.sink_type = 'hbase'
),
dim_cells AS (
    SELECT sink_table, id, k, v FROM (
        SELECT sink_table, json_extract_string(after, '$.' || pk) AS id, k, json_extract_string(after, '$.' || k) AS v,
            row_number() OVER (PARTITION BY sink_table, json_extract_string(after, '$.' || pk), k ORDER BY seq DESC) AS rn
        FROM dim_rows, unnest(json_keys(after)) AS t(k)
        WHERE list_contains(listed, k) AND list_contains(listed, pk)
    )
    WHERE rn = 1 AND id IS NOT NULL
)

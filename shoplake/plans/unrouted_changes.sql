-- Non-delete changes whose live rule (latest rule row at or before the change) is missing or a DELETE.
WITH envelopes AS (
    SELECT DISTINCT seq, commit_time, split_part(topic, '.', 3) AS table_name,
        CASE WHEN lower(op) IN ('create', 'read') THEN 'insert' ELSE lower(op) END AS type
    FROM db_changes
),
judged AS (
    SELECT e.*, (
        SELECT r.op FROM route_rules r
        WHERE r.source_table = e.table_name AND r.operate_type = e.type AND r.commit_time <= e.commit_time
        ORDER BY r.commit_time DESC, r.seq DESC LIMIT 1) AS rule_op
    FROM envelopes e
    WHERE e.type <> 'delete'
)
SELECT seq, commit_time, table_name, type FROM judged WHERE rule_op IS NULL OR rule_op = 'DELETE'

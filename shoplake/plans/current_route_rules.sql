-- Rules in force at 2024-03-11 00:00 UTC: the latest row per (source_table, operate_type), unless it is a DELETE.
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend, seq
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY source_table, operate_type ORDER BY commit_time DESC, seq DESC) AS rn
    FROM route_rules
    WHERE commit_time <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
)
WHERE rn = 1 AND op <> 'DELETE'

-- One row per element of each page record's displays array, in array order.
WITH {log_records},
page_lines AS (
    SELECT p.log_offset, p.page_id, p.mid, p.ts, l.line
    FROM pages p JOIN first_lines l USING (log_offset)
    WHERE CASE WHEN json_valid(l.line) THEN json_type(l.line, '$.displays') END = 'ARRAY'
),
elements AS (
    SELECT log_offset, page_id, mid, ts, i,
        json_extract(line, '$.displays[' || i || ']') AS e
    FROM page_lines, range(CAST(json_array_length(line, '$.displays') AS BIGINT)) AS t(i)
),
element_fields AS (
    SELECT *,
        json_type(e, '$.order') AS order_type, json_extract_string(e, '$.order') AS order_text,
        json_type(e, '$.pos_id') AS pos_type, json_extract_string(e, '$.pos_id') AS pos_text
    FROM elements
)
SELECT log_offset, CAST(i + 1 AS INTEGER) AS idx, page_id, mid, ts,
    json_extract_string(e, '$.display_type') AS display_type,
    json_extract_string(e, '$.item') AS item,
    json_extract_string(e, '$.item_type') AS item_type,
    CASE
        WHEN order_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(order_text AS BIGINT)
        WHEN order_type = 'VARCHAR' AND regexp_full_match(order_text, '-?[0-9]+') THEN TRY_CAST(order_text AS BIGINT)
    END AS display_order,
    CASE
        WHEN pos_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(pos_text AS BIGINT)
        WHEN pos_type = 'VARCHAR' AND regexp_full_match(pos_text, '-?[0-9]+') THEN TRY_CAST(pos_text AS BIGINT)
    END AS pos_id
FROM element_fields

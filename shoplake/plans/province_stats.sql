-- Order amount, distinct orders and earliest time per 10-second window and province.
WITH {routed_orders},
provinces AS (
    SELECT TRY_CAST(id AS BIGINT) AS province_id,
        max(v) FILTER (WHERE k = 'name') AS province_name,
        max(v) FILTER (WHERE k = 'area_code') AS province_area_code,
        max(v) FILTER (WHERE k = 'iso_code') AS province_iso_code,
        max(v) FILTER (WHERE k = 'iso_3166_2') AS province_3166_2_code
    FROM dim_cells WHERE sink_table = 'dim_base_province'
    GROUP BY id
),
lines AS (
    SELECT j.*, p.province_name, p.province_area_code, p.province_iso_code, p.province_3166_2_code,
        epoch_ms(CAST(floor(epoch_ms(j.create_time) / 10000) * 10000 AS BIGINT)) AS stt
    FROM joined_lines j LEFT JOIN provinces p USING (province_id)
    WHERE j.create_time IS NOT NULL
)
SELECT stt, stt + INTERVAL 10 SECOND AS edt, province_id, province_name, province_area_code, province_iso_code,
    province_3166_2_code, CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS order_amount,
    count(DISTINCT order_id) AS order_count, min(create_time) AS ts
FROM lines
GROUP BY ALL

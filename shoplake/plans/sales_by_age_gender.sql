-- Ordered amount, distinct orders and buyers per user gender and ten-year age band.
WITH {routed_orders},
{order_wide_rows}
SELECT user_gender, CAST(10 * floor(user_age / 10) AS INTEGER) AS age_band,
    CAST(sum(split_total_amount) AS DECIMAL(38, 2)) AS amount, count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS buyers
FROM order_wide_rows
GROUP BY 1, 2

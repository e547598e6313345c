-- Per UTC day: buyers, buyers whose first order day it is, and their share.
WITH {routed_orders},
user_days AS (
    SELECT DISTINCT user_id, CAST(create_time AS DATE) AS day
    FROM orders WHERE user_id IS NOT NULL AND create_time IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first_day FROM user_days GROUP BY user_id)
SELECT d.day, count(*) AS buyers, count(*) FILTER (WHERE d.day = f.first_day) AS new_buyers,
    count(*) FILTER (WHERE d.day = f.first_day) / count(*) AS new_share
FROM user_days d JOIN firsts f USING (user_id)
GROUP BY d.day

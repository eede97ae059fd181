WITH last_items AS (
    SELECT store_key, total_orders, total_items,
           trunc((epoch_us(repaired_bump_at) - epoch_us(order_start_at)) / 1000000) / 60 AS order_minutes
    FROM entree_items JOIN order_concurrent_load USING (store_key, business_date, check_num, order_minute)
    WHERE line_id IN (SELECT line_id FROM ticket_time_trimming WHERE removed_in_pass IS NULL)
    QUALIFY row_number() OVER (PARTITION BY store_key, business_date, check_num, order_minute
                               ORDER BY repaired_bump_at DESC NULLS LAST, line_id) = 1
)
SELECT store_key, measure, x, count(order_minutes) AS n_orders, avg(order_minutes) AS mean_minutes
FROM last_items UNPIVOT (x FOR measure IN (total_orders, total_items))
GROUP BY ALL
HAVING n_orders > 20

SELECT store_key, measure, x, count(order_minutes) AS n_orders, avg(order_minutes) AS mean_minutes
FROM order_file_job UNPIVOT (x FOR measure IN (total_orders, total_items))
GROUP BY ALL
HAVING n_orders > 20

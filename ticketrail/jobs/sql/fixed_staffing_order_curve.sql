SELECT store_key, total_items, count(*) AS n_orders, median(order_seconds) / 60 AS median_minutes
FROM order_model_features
WHERE cook_hours = 7 AND server_hours >= 10
GROUP BY ALL
HAVING n_orders > 5

SELECT area_name, store_key, business_date, channel, sum(num_orders) AS num_orders
FROM regular_channel_orders
WHERE area_name IS NOT NULL
GROUP BY ALL

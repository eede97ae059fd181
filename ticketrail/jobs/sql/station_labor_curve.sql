SELECT holiday, station_name, station_minutes, count(order_minutes) AS items,
       median(order_minutes) AS median_order_minutes
FROM item_labor_efficiency
GROUP BY ALL
HAVING items > 200

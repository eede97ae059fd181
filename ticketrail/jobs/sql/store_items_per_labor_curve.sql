SELECT store_key, holiday, station_name, items_per_labor, count(duration) AS items, median(duration) AS median_minutes
FROM (SELECT *, if(holiday = 0, ticket_minutes, order_minutes) AS duration FROM item_labor_efficiency)
WHERE station_minutes > 0
GROUP BY ALL
HAVING items > 30

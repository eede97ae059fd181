SELECT scope, store_key, day_of_week, quarter_hour, station_name,
       avg(coalesce(open_items, 0)) AS mean_items, avg(coalesce(bottleneck_orders, 0)) AS mean_bottleneck_orders
FROM slots_by_scope
JOIN (SELECT DISTINCT store_key, station_name FROM slot_station_load) USING (store_key)
LEFT JOIN slot_station_load USING (store_key, business_date, time_key, station_name)
GROUP BY ALL

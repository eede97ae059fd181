SELECT store_key, business_date, time_key, station_name, slot_start, total_items, total_orders,
       coalesce(open_items, 0) AS open_items, coalesce(bottleneck_orders, 0) AS bottleneck_orders,
       'open_items_' || suffix AS items_column, 'bottleneck_orders_' || suffix AS orders_column
FROM slot_load
JOIN (
    SELECT DISTINCT store_key, station_name,
           lower(regexp_replace(station_name[:32], '[^A-Za-z0-9]+', '_', 'g')) || '_' || sha256(station_name)[:10] AS suffix
    FROM slot_station_load
) USING (store_key)
LEFT JOIN slot_station_load USING (store_key, business_date, time_key, station_name)

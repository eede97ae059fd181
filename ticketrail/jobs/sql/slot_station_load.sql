SELECT store_key, business_date, time_key, station_name,
       count(*) FILTER (kind = 'item') AS open_items, count(*) FILTER (kind = 'order') AS bottleneck_orders
FROM slot_overlaps
WHERE station_name IS NOT NULL
GROUP BY ALL

SELECT store_key, day_name || ' ' || left(slot_time, 5) AS time_label, full_hour,
       list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_name)
           AS day_number,
       nullif(on_site_items, 'NaN') AS on_site_items, nullif(off_site_items, 'NaN') AS off_site_items,
       nullif(off_site_orders, 'NaN') AS off_site_orders
FROM store_demand_slots

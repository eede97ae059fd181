SELECT scope, store_key, day_of_week, quarter_hour, count(*) AS slots,
       avg(on_site_orders) AS on_site_orders, avg(off_site_orders) AS off_site_orders,
       avg(total_orders) AS total_orders, avg(on_site_items) AS on_site_items, avg(off_site_items) AS off_site_items,
       avg(total_items) AS total_items, avg(seated_guests) AS seated_guests
FROM slots_by_scope
GROUP BY ALL

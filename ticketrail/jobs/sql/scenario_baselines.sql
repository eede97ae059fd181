WITH order_sizes AS (
    SELECT store_key, day_of_week, quarter_hour,
           sum(off_site_items) / nullif(sum(off_site_orders), 0) AS items_per_off_site_order
    FROM order_model_features
    GROUP BY ALL
)
SELECT store_key, day_of_week, quarter_hour, count(*) AS n_orders, median(order_seconds) AS median_order_seconds,
       median(on_site_orders) AS median_on_site_orders, median(on_site_items) AS median_on_site_items,
       median(seated_guests) AS median_seated_guests, median(holiday) AS median_holiday,
       median(cook_hours::DOUBLE) AS median_cook_hours, median(prep_hours::DOUBLE) AS median_prep_hours,
       median(server_hours::DOUBLE) AS median_server_hours, median(all_station_hours) AS median_all_station_hours,
       items_per_off_site_order
FROM order_model_features JOIN order_sizes USING (store_key, day_of_week, quarter_hour)
WHERE party_size = 2
GROUP BY ALL

SELECT line_id, store_key, business_date, full_hour, holiday, station_name, items_at_station, total_items,
       ticket_time / 60 AS ticket_minutes, cook_time / 60 AS cook_minutes, order_time / 60 AS order_minutes,
       100 * ticket_time / nullif(sent_time, 0) AS percent_of_standard,
       coalesce(cook, 0)::DECIMAL(18, 2) AS cook_hours, coalesce(prep, 0)::DECIMAL(18, 2) AS prep_hours,
       coalesce(server, 0)::DECIMAL(18, 2) AS server_hours, coalesce(runner, 0)::DECIMAL(18, 2) AS runner_hours,
       coalesce(expo, 0)::DECIMAL(18, 2) AS expo_hours, coalesce(bar, 0)::DECIMAL(18, 2) AS bar_hours,
       coalesce(primary_minutes, 0) AS station_minutes,
       round_even(station_minutes / 6, 0) / 10 AS labor_at_station,
       total_items / nullif(cook_hours, 0) AS items_per_cook,
       round_even(600 * items_at_station / nullif(station_minutes, 0), 0) / 10 AS items_per_labor
FROM (SELECT *, full_hour AS labor_hour FROM station_item_counts)
LEFT JOIN hourly_category_labor USING (store_key, business_date, labor_hour)
LEFT JOIN station_labor_hours USING (store_key, business_date, labor_hour, station_name)

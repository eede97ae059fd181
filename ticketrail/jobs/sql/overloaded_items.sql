SELECT line_id, store_key, business_date, full_hour, station_name, items_at_station, station_minutes, items_per_labor,
       ticket_minutes
FROM item_labor_efficiency
WHERE station_minutes > 0 AND items_per_labor > 100

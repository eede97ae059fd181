SELECT line_id, store_key, business_date, station_name, ticket_time, items_at_station, total_items
FROM station_item_counts

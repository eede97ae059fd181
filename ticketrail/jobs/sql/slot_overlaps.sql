WITH slots AS (
    SELECT DISTINCT store_key, business_date, time_key, slot_start, quarter_hour, day_of_week, holiday
    FROM repaired_items
), spans AS (
    SELECT 'item' AS kind, store_key, business_date, order_start_at AS starts, repaired_bump_at AS ends,
           off_site, station_name
    FROM repaired_items
    UNION ALL BY NAME
    SELECT 'order' AS kind, store_key, business_date, order_start_at AS starts, finished_at AS ends,
           off_site, bottleneck_station AS station_name
    FROM kitchen_orders
    UNION ALL BY NAME
    SELECT 'table' AS kind, store_key, business_date, open_at AS starts, close_at AS ends, party_size
    FROM table_occupancy
)
SELECT slots.*, kind, off_site, station_name, party_size
FROM slots
LEFT JOIN spans ON spans.store_key = slots.store_key AND spans.business_date = slots.business_date
               AND starts < slot_start + INTERVAL 15 MINUTE AND ends > slot_start

WITH counts AS (
    SELECT line_id, (sum(items_cooking) FILTER (busy_station = own_station))::BIGINT AS items_at_station,
           sum(items_cooking)::BIGINT AS total_items
    FROM cross_station_concurrency
    GROUP BY line_id
)
SELECT line_id, store_key, business_date, full_hour, holiday, check_num, product_key, station_name, sent_time,
       ticket_time, cook_time, order_time, items_at_station, total_items
FROM station_item_extract JOIN counts USING (line_id)
WHERE items_at_station >= 1

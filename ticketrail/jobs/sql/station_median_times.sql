SELECT station_name, items_at_station, holiday, count(*) AS items,
       median(order_time) / 60 AS median_order_minutes,
       median(cook_time) / 60 AS median_cook_minutes,
       median(ticket_time) / 60 AS median_ticket_minutes,
       median(100 * ticket_time / nullif(sent_time, 0)) AS median_percent_of_standard
FROM station_item_counts
GROUP BY ALL
HAVING count(*) > 30

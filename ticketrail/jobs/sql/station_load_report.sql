SELECT day_type, station_name, items_at_station, count(*) AS items,
       avg(ticket_time) AS avg_ticket_time, avg(cook_time) AS avg_cook_time, avg(order_time) AS avg_order_time
FROM (SELECT *, unnest(['all', if(holiday = 1, 'holiday', 'non_holiday')]) AS day_type FROM station_item_counts)
GROUP BY ALL

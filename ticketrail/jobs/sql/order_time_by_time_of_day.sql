SELECT store_key, grain, clock,
       avg(order_seconds) FILTER (day_of_week = 0) AS monday,
       avg(order_seconds) FILTER (day_of_week = 1) AS tuesday,
       avg(order_seconds) FILTER (day_of_week = 2) AS wednesday,
       avg(order_seconds) FILTER (day_of_week = 3) AS thursday,
       avg(order_seconds) FILTER (day_of_week = 4) AS friday,
       avg(order_seconds) FILTER (day_of_week = 5) AS saturday,
       avg(order_seconds) FILTER (day_of_week = 6) AS sunday
FROM (SELECT *, floor(quarter_hour * 2) / 2 AS half_hour FROM order_file_job WHERE kept)
UNPIVOT (clock FOR grain IN (quarter_hour, half_hour))
GROUP BY ALL

WITH open_slots AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, order_start_at), bumped_at, INTERVAL 15 MINUTE))
              AS slot_start
    FROM distinct_lines
    WHERE station_name IS NOT NULL AND bumped_at > order_start_at AND bumped_at <= order_start_at + INTERVAL 24 HOUR
)
SELECT store_key, station_name, slot_start, count(*) AS open_lines,
       count(*) FILTER (order_start_at >= slot_start) AS started_lines
FROM open_slots
GROUP BY ALL

SELECT store_key, business_date, check_num, order_minute, count(*) OVER same_order AS items, line_id AS last_line_id,
       station_name AS bottleneck_station, off_site, order_start_at, repaired_bump_at AS finished_at
FROM repaired_items
WINDOW same_order AS (PARTITION BY store_key, business_date, check_num, order_minute)
QUALIFY row_number() OVER (same_order ORDER BY repaired_bump_at DESC NULLS LAST, line_id) = 1

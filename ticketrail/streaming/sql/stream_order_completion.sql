WITH timed AS (
    SELECT *, make_timestamp(round_even(epoch_us(order_start_at) / 60000000, 0)::BIGINT * 60000000) AS order_minute,
           trunc((epoch_us(bumped_at) - epoch_us(order_start_at)) / 1000000)::BIGINT AS order_seconds
    FROM kitchen_lines
    WHERE order_start_at IS NOT NULL AND bumped_at IS NOT NULL
)
SELECT store_key, date_key, check_num, order_minute, line_id AS last_line_id, station_name AS bottleneck_station,
       bumped_at AS finished_at, order_seconds, (order_seconds > 2400)::INT AS long_order
FROM timed
QUALIFY row_number() OVER (PARTITION BY store_key, date_key, check_num, order_minute
                           ORDER BY bumped_at DESC, line_id) = 1

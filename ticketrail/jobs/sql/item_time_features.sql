WITH clocked AS (
    SELECT *, (time_key - 1) / 4 + if(start_time <= 400, 24, 0) AS quarter_hour,
           business_date + to_minutes((time_key - 1) * 15) + to_days(if(start_time < 500, 1, 0)) AS slot_start,
           date_trunc('minute', order_start_at) AS whole_minute,
           epoch_us(order_start_at) % 60000000 AS micros_past
    FROM kitchen_item_extract
)
SELECT line_id, store_key, business_date, strftime(slot_start, '%H:%M') AS slot_label, quarter_hour,
       floor(quarter_hour * 2) / 2 AS half_hour, floor(quarter_hour)::INT AS clock_hour, slot_start,
       slot_start - to_minutes(minute(slot_start) % 30) AS half_hour_start,
       (isodow(business_date) - 1)::INT AS day_of_week, dayname(business_date) AS day_name,
       week(business_date)::INT AS iso_week, (isodow(business_date) <= 5)::INT AS is_weekday,
       whole_minute + to_minutes(
           CASE WHEN micros_past = 30000000 THEN minute(whole_minute) % 2 ELSE (micros_past > 30000000)::INT END
       ) AS order_minute,
       if(holiday_desc IS NULL OR contains(holiday_desc, '/'), 0, 1) AS holiday,
       if(channel_name IN ('Dining Room', 'Bar', 'Bar Dining', 'Patio'), 0, 1) AS off_site
FROM clocked

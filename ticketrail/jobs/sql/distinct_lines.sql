SELECT min(line_id) AS line_id, store_key, date_key, time_key, check_num, product_key, station_name, course_name,
       employee_key, sent_time, order_start_at, normal_at, cooking_at, bumped_at
FROM kitchen_lines
GROUP BY ALL

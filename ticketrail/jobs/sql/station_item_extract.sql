WITH entrees AS (
    SELECT *, date_trunc('minute', order_start_at) AS start_minute
    FROM kitchen_item_extract item
    WHERE business_date BETWEEN '2019-04-01' AND '2019-06-30' AND course_name = 'ENTREES'
      AND channel_name IS NOT NULL AND station_name <> 'KMEXPO'
      AND NOT EXISTS (
          SELECT 1 FROM employee_meals meal
          WHERE meal.employee_key IS NOT NULL AND meal.store_key = item.store_key
            AND meal.date_key = item.date_key AND meal.check_num = item.check_num
      )
)
SELECT line_id, store_key, business_date, check_num, product_key, station_name,
       ((time_key - 1) // 4)::INT AS full_hour, (time_key - 1) // 2 / 2 AS half_hour,
       (time_key - 1) / 4 AS quarter_hour,
       if(holiday_desc IS NULL OR regexp_matches(holiday_desc, '^[0-9]{2}/[0-9]{2}/[0-9]'), 0, 1) AS holiday,
       start_minute, sent_time, cooking_at, bumped_at, ticket_time, cook_time, order_time,
       row_number() OVER (PARTITION BY store_key, business_date, check_num, product_key, start_minute
                          ORDER BY ticket_time DESC NULLS LAST, line_id)::INT AS slowest_rank,
       row_number() OVER (PARTITION BY store_key, business_date, check_num, product_key, start_minute, station_name
                          ORDER BY ticket_time DESC NULLS LAST, line_id)::INT AS repeat_rank
FROM entrees

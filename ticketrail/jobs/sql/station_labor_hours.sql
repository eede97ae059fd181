WITH coverage AS (
    SELECT store_key, business_date, employee_key, station_name,
           bool_or(is_primary AND labor_category = 'Cook') AS is_primary
    FROM schedule_extract JOIN shift_station_match USING (shift_id, store_key, employee_key)
    GROUP BY ALL
)
SELECT store_key, business_date, labor_hour, station_name, coalesce(sum(labor_minutes), 0) / 60 AS station_hours,
       coalesce(sum(labor_minutes) FILTER (is_primary), 0)::BIGINT AS primary_minutes
FROM cook_labor_extract JOIN coverage USING (store_key, business_date, employee_key)
GROUP BY ALL

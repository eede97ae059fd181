SELECT shift_id, business_date, store_key, employee_key, employee_num, shift_name, job_name, labor_category,
       location_name, schedule_start, schedule_end,
       hour(schedule_start)::INT AS start_hour, hour(schedule_end)::INT AS end_hour
FROM labor_shifts JOIN calendar_days USING (date_key)
WHERE business_date BETWEEN '2018-01-10' AND '2019-07-11' AND job_name IS NOT NULL AND labor_category IS NOT NULL

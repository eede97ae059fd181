WITH entries AS (
    SELECT 'line' AS kind, store_key, date_key FROM kitchen_lines
    UNION ALL SELECT 'check', store_key, date_key FROM guest_checks
    UNION ALL SELECT 'meal', store_key, date_key FROM employee_meals
    UNION ALL SELECT 'shift', store_key, date_key FROM labor_shifts
    UNION ALL SELECT 'employee labor', store_key, date_key FROM employee_labor
    UNION ALL SELECT 'category labor', store_key, date_key FROM category_labor
    UNION ALL
    SELECT 'lone line', store_key, date_key
    FROM kitchen_lines ANTI JOIN guest_checks USING (store_key, date_key, check_num)
    UNION ALL
    SELECT 'lone check', store_key, date_key
    FROM (SELECT DISTINCT store_key, date_key, check_num FROM guest_checks)
    ANTI JOIN kitchen_lines USING (store_key, date_key, check_num)
)
SELECT store_key, date_key, business_date,
       count(*) FILTER (kind = 'line') AS line_rows,
       count(*) FILTER (kind = 'check') AS check_rows,
       count(*) FILTER (kind = 'meal') AS meal_rows,
       count(*) FILTER (kind = 'shift') AS shift_rows,
       count(*) FILTER (kind = 'employee labor') AS employee_labor_rows,
       count(*) FILTER (kind = 'category labor') AS category_labor_rows,
       count(*) FILTER (kind = 'lone line') AS lines_without_check,
       count(*) FILTER (kind = 'lone check') AS checks_without_lines
FROM entries JOIN calendar_days USING (date_key)
WHERE business_date BETWEEN DATE '2019-04-01' AND DATE '2019-06-30'
GROUP BY ALL

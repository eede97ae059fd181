SELECT store_key, business_date, labor_hour, employee_key, job_name, labor_category, labor_minutes
FROM employee_labor JOIN calendar_days USING (date_key)
WHERE labor_category = 'Cook' AND job_name IS NOT NULL AND business_date BETWEEN '2018-01-03' AND '2019-07-11'

SELECT store_key, business_date, labor_hour,
       sum(labor_hours) FILTER (labor_category = 'Cook') AS cook,
       sum(labor_hours) FILTER (labor_category = 'Prep') AS prep,
       sum(labor_hours) FILTER (labor_category = 'Server') AS server,
       sum(labor_hours) FILTER (labor_category = 'Runner') AS runner,
       sum(labor_hours) FILTER (labor_category = 'Expo') AS expo,
       sum(labor_hours) FILTER (labor_category = 'Bar') AS bar,
       sum(labor_hours) FILTER (labor_category IS NOT NULL) AS every_category
FROM category_labor_extract
GROUP BY ALL

WITH numbered AS (
    SELECT *, try_cast(regexp_extract(replace(left(hour_label, 2), ' ', ''), '^[0-9]+$') AS INT) AS number
    FROM category_labor
)
SELECT store_key, business_date, labor_category, hour_label,
       CASE WHEN number BETWEEN 1 AND 12 THEN number % 12 + if(contains(hour_label, 'PM'), 12, 0) END AS labor_hour,
       labor_hours
FROM numbered JOIN calendar_days USING (date_key)
WHERE store_key NOT IN (-1, -2) AND business_date BETWEEN '2018-01-10' AND '2019-07-11'

WITH dated AS (
    SELECT store_key, source, business_date
    FROM (
        SELECT store_key, date_key, 'kitchen_lines' AS source FROM kitchen_lines
        UNION ALL SELECT store_key, date_key, 'guest_checks' FROM guest_checks
        UNION ALL SELECT store_key, date_key, 'labor_shifts' FROM labor_shifts
        UNION ALL SELECT store_key, date_key, 'employee_labor' FROM employee_labor
        UNION ALL SELECT store_key, date_key, 'category_labor' FROM category_labor
    )
    LEFT JOIN calendar_days USING (date_key)
), expected AS (
    SELECT store_key, business_date,
           unnest(['kitchen_lines', 'guest_checks', 'labor_shifts', 'employee_labor', 'category_labor']) AS source
    FROM (SELECT DISTINCT store_key, business_date FROM dated WHERE source = 'kitchen_lines')
), gaps AS (
    SELECT store_key, source, count(expected.business_date) FILTER (held.source IS NULL) AS missing_days
    FROM expected LEFT JOIN (SELECT DISTINCT * FROM dated) held USING (store_key, source, business_date)
    GROUP BY ALL
)
SELECT store_key, source, count(dated.source) AS n_rows, count(dated.source) - count(business_date) AS undated_rows,
       count(DISTINCT business_date) AS n_days, min(business_date) AS first_date, max(business_date) AS last_date,
       missing_days
FROM gaps LEFT JOIN dated USING (store_key, source)
GROUP BY ALL

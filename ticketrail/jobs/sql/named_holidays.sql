WITH named AS (
    SELECT business_date, left(holiday_desc, -7) AS name FROM calendar_days
    WHERE NOT contains(holiday_desc, '/') AND business_date BETWEEN '2018-06-26' AND '2019-06-26'
)
SELECT business_date,
       CASE WHEN contains(name, 'New Years') THEN 'New Year' WHEN contains(name, 'Thanksgiving') THEN 'Thanksgiving'
            WHEN contains(name, 'Christmas') THEN 'Christmas' ELSE name END AS holiday_name,
       holiday_name IN ('Mothers Day', 'Christmas', 'Valentines Day', 'Fathers Day') AS busy
FROM named

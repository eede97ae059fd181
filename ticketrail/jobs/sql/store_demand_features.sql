WITH parts AS (
    SELECT *, on_site_items / nullif(productive_seats, 0) AS per_seat,
           day_number <= 5 AND full_hour IN (12, 13) AS weekday_lunch,
           day_number <= 4 AND full_hour IN (18, 19) AS weekday_dinner,
           day_number >= 6 AND full_hour IN (11, 12, 13) AS weekend_lunch,
           day_number >= 5 AND full_hour IN (18, 19, 20) AS weekend_dinner
    FROM labeled_demand_slots JOIN stores USING (store_key)
), features AS (
    SELECT store_key, productive_sqft, productive_seats,
           avg(per_seat) FILTER (weekday_lunch) AS per_seat_weekday_lunch,
           avg(per_seat) FILTER (weekday_dinner) AS per_seat_weekday_dinner,
           avg(per_seat) FILTER (weekend_lunch) AS per_seat_weekend_lunch,
           avg(per_seat) FILTER (weekend_dinner) AS per_seat_weekend_dinner,
           avg(off_site_items) FILTER (weekday_lunch) AS off_site_weekday_lunch,
           avg(off_site_items) FILTER (weekday_dinner) AS off_site_weekday_dinner,
           avg(off_site_items) FILTER (weekend_lunch) AS off_site_weekend_lunch,
           avg(off_site_items) FILTER (weekend_dinner) AS off_site_weekend_dinner
    FROM parts
    GROUP BY ALL
)
SELECT * FROM features WHERE COLUMNS('_(lunch|dinner)$') IS NOT NULL

WITH RECURSIVE filling AS (
    SELECT 0 AS step, line_id, item.store_key, party_size, holiday, day_of_week, is_weekday, half_hour, clock_hour,
           if(table_open_minutes BETWEEN 30 AND 300, table_open_minutes, NULL)::DOUBLE AS known
    FROM items_within_hours item JOIN items_in_scope USING (line_id)
    WHERE off_site = 0
    UNION ALL
    SELECT step + 1, line_id, store_key, party_size, holiday, day_of_week, is_weekday, half_hour, clock_hour,
           coalesce(known, CASE WHEN (step >= 7 OR holiday = (step < 3)::INT)
                                     AND count(known) OVER alike
                                         >= CASE WHEN step < 7 THEN 30 WHEN step < 11 THEN 25
                                                 WHEN step = 11 THEN 20 ELSE 5 END
                                     AND 10 * count(known) OVER alike >= if(step < 7, 7, 5) * count(*) OVER alike
                                THEN median(known) OVER alike END)
    FROM filling
    WHERE step < 13
    WINDOW alike AS (
        PARTITION BY store_key, party_size, if(step < 7, holiday, 0),
                     CASE WHEN step IN (3, 4, 7, 8) THEN day_of_week WHEN step IN (5, 6, 9, 10) THEN is_weekday END,
                     CASE WHEN step IN (0, 3, 5, 7, 9) THEN half_hour WHEN step IN (1, 4, 6, 8, 10) THEN clock_hour END
    )
)
SELECT line_id, store_key, party_size, max(known) AS table_minutes, min(step) FILTER (known IS NOT NULL) AS fill_step
FROM filling
GROUP BY ALL

WITH RECURSIVE filling AS (
    SELECT 0 AS step, line_id, item.store_key, item.product_key, scoped.party_size, holiday, day_of_week, is_weekday,
           half_hour, clock_hour,
           CASE WHEN ticket_time <= 90 OR ticket_time / nullif(sent_time, 0) < 0.3::DOUBLE THEN NULL
                ELSE ticket_time END::DOUBLE AS known
    FROM items_within_hours item JOIN items_in_scope scoped USING (line_id)
    UNION ALL
    SELECT step + 1, line_id, store_key, product_key, party_size, holiday, day_of_week, is_weekday,
           half_hour, clock_hour,
           coalesce(known, CASE WHEN (step >= 7 OR holiday = (step < 3)::INT) AND count(known) OVER alike >= 25
                                     AND 2 * count(known) OVER alike >= count(*) OVER alike
                                THEN sum(known * party_size) OVER alike
                                     / sum(party_size) FILTER (known IS NOT NULL) OVER alike END)
    FROM filling
    WHERE step < 11
    WINDOW alike AS (
        PARTITION BY store_key, product_key, if(step < 7, holiday, 0),
                     CASE WHEN step IN (3, 4, 7, 8) THEN day_of_week WHEN step IN (5, 6, 9, 10) THEN is_weekday END,
                     CASE WHEN step IN (0, 3, 5, 7, 9) THEN half_hour WHEN step <> 2 THEN clock_hour END
    )
), filled AS (
    SELECT line_id, party_size, max(known) AS known, min(step) FILTER (known IS NOT NULL) AS step
    FROM filling
    GROUP BY ALL
)
SELECT line_id, store_key, filled.party_size, coalesce(known, sent_time) AS ticket_seconds,
       coalesce(step, if(sent_time IS NULL, NULL, 12)) AS fill_step
FROM filled JOIN items_within_hours USING (line_id)

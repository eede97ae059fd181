WITH RECURSIVE scoped AS (
    SELECT item.*, scope.party_size AS party
    FROM items_within_hours item JOIN items_in_scope scope USING (line_id)
), recorded AS (
    SELECT 'ticket_seconds' AS column_name, product_key AS alike, *,
           CASE WHEN ticket_time <= 90 OR ticket_time / nullif(sent_time, 0) < 0.3::DOUBLE THEN NULL
                ELSE ticket_time END::DOUBLE AS known
    FROM scoped
    UNION ALL
    SELECT 'table_minutes', party, *, if(table_open_minutes BETWEEN 30 AND 300, table_open_minutes, NULL)
    FROM scoped
    WHERE off_site = 0
), filling AS (
    SELECT 0 AS step, column_name, statistic, line_id, store_key, alike, holiday, day_of_week, is_weekday, half_hour,
           clock_hour, known
    FROM recorded, unnest(['mean', 'median', 'min', 'max', 'first', 'last']) AS statistics(statistic)
    UNION ALL
    SELECT step + 1, column_name, statistic, line_id, store_key, alike, holiday, day_of_week, is_weekday, half_hour,
           clock_hour,
           coalesce(known, CASE WHEN CASE WHEN column_name = 'table_minutes' AND step < 7
                                          THEN n_known >= 30 AND 10 * n_known >= 7 * n_rows
                                          ELSE n_known >= CASE step WHEN 11 THEN 20 WHEN 12 THEN 5 ELSE 25 END
                                               AND 2 * n_known >= n_rows END
                                     AND (step >= 7 OR holiday = (step < 3)::INT)
                                THEN of_group END)
    FROM (
        SELECT *, count(known) OVER peers AS n_known, count(*) OVER peers AS n_rows,
               CASE statistic WHEN 'mean' THEN avg(known) OVER peers WHEN 'median' THEN median(known) OVER peers
                              WHEN 'min' THEN min(known) OVER peers WHEN 'max' THEN max(known) OVER peers
                              WHEN 'first' THEN arg_min(known, line_id) OVER peers
                              ELSE arg_max(known, line_id) OVER peers END AS of_group
        FROM filling
        WHERE step < if(column_name = 'table_minutes', 13, 11)
        WINDOW peers AS (
            PARTITION BY column_name, statistic, store_key, alike, if(step < 7, holiday, 0),
                         CASE WHEN step IN (3, 4, 7, 8) THEN day_of_week WHEN step IN (5, 6, 9, 10) THEN is_weekday END,
                         CASE WHEN step IN (0, 3, 5, 7, 9) THEN half_hour
                              WHEN step IN (1, 4, 6, 8, 10) THEN clock_hour END
        )
    )
), filled AS (
    SELECT column_name, statistic, line_id, max(known) AS known, min(step) FILTER (known IS NOT NULL) AS step
    FROM filling
    GROUP BY ALL
), closed AS (
    SELECT column_name, statistic, line_id, store_key, if(column_name = 'ticket_seconds', sent_time, NULL) AS standard,
           coalesce(known, standard) AS result, coalesce(step, if(standard IS NULL, NULL, 12)) AS fill_step
    FROM filled JOIN scoped USING (line_id)
    WHERE step IS DISTINCT FROM 0
)
SELECT column_name, line_id, store_key, fill_step,
       max(result) FILTER (statistic = 'mean') AS by_mean, max(result) FILTER (statistic = 'median') AS by_median,
       max(result) FILTER (statistic = 'min') AS by_min, max(result) FILTER (statistic = 'max') AS by_max,
       max(result) FILTER (statistic = 'first') AS by_first, max(result) FILTER (statistic = 'last') AS by_last
FROM closed
GROUP BY ALL

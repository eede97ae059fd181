WITH last_items AS (
    SELECT *, business_date + to_hours(open_hour) + to_minutes(open_minute) + to_days((open_hour <= 4)::INT) AS open_at,
           open_at + to_microseconds(floor(table_minutes * 60000000)::BIGINT) AS paid_at
    FROM repaired_items
    WHERE off_site = 0
    QUALIFY row_number() OVER (PARTITION BY store_key, business_date, check_num
                               ORDER BY repaired_bump_at DESC NULLS LAST, line_id) = 1
)
SELECT store_key, business_date, check_num, party_size, table_minutes, repaired_bump_at AS last_bump_at, open_at,
       if(paid_at <= repaired_bump_at, repaired_bump_at + INTERVAL 10 MINUTE, paid_at) AS close_at
FROM last_items

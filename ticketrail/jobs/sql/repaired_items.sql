SELECT item.*, scoped.party_size, ticket_seconds, repaired_bump_at,
       if(off_site = 0, table_minutes, table_open_minutes) AS table_minutes
FROM items_within_hours item
JOIN items_in_scope scoped USING (line_id)
JOIN ticket_time_imputation USING (line_id)
LEFT JOIN table_minutes_imputation USING (line_id)

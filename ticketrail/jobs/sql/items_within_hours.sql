SELECT item.*, features.* EXCLUDE (line_id, store_key, business_date)
FROM kitchen_item_extract item
JOIN item_time_features features USING (line_id)
JOIN operating_hours opening ON opening.store_key = item.store_key AND opening.day_name = features.day_name
WHERE open_clock <= half_hour AND half_hour < close_clock AND NOT isnan(close_clock)

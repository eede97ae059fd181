SELECT slot.*, scope
FROM (SELECT *, unnest(['all_days', 'non_holiday', 'regular']) AS scope FROM slot_load) slot
JOIN operating_hours opening ON opening.store_key = slot.store_key AND day_name = dayname(business_date)
WHERE open_clock <= quarter_hour AND quarter_hour < close_clock AND NOT isnan(close_clock)
  AND (scope = 'all_days' OR holiday = 0) AND (scope <> 'regular' OR business_date >= '2018-07-11')

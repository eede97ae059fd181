SELECT item.line_id, other.station_name AS busy_station, item.store_key, item.station_name AS own_station,
       count(*) AS items_cooking
FROM station_item_extract item
JOIN station_item_extract other USING (store_key, business_date)
WHERE other.cooking_at < item.cooking_at AND item.cooking_at < other.bumped_at
GROUP BY ALL

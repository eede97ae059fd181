WITH per_shift AS (
    SELECT shift_id, string_agg(station_name, '|' ORDER BY station_name) AS stations,
           max(station_name) FILTER (is_primary) AS primary_station
    FROM shift_station_match
    GROUP BY shift_id
)
SELECT store_key, lower(coalesce(location_name, '')) AS location, count(*) AS shifts,
       stations IS NOT NULL AS matched, stations, primary_station
FROM labor_shifts LEFT JOIN per_shift USING (shift_id)
GROUP BY ALL

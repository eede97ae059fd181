SELECT time_label, row_number() OVER (ORDER BY count(*) DESC, time_label)::INT AS place, count(*) AS peaks
FROM store_peak_slots
GROUP BY time_label
QUALIFY place <= 8

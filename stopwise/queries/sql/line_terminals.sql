-- The end stops of each line's least direction other than the way back.
SELECT line_no, direction,
    arg_min(stop_name, stop_seq) AS first_stop,
    arg_min(lng, stop_seq) AS first_lng,
    arg_min(lat, stop_seq) AS first_lat,
    arg_max(stop_name, stop_seq) AS last_stop,
    arg_max(lng, stop_seq) AS last_lng,
    arg_max(lat, stop_seq) AS last_lat
FROM listed_stops
WHERE direction <> 1
GROUP BY line_no, direction
QUALIFY direction = min(direction) OVER (PARTITION BY line_no)

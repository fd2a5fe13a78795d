-- For each place in a stop list, the usable entry that was made last.
SELECT line_no, direction, stop_seq, stop_name, s.lng, s.lat, cell
FROM bus_stops s JOIN position_cells p ON p.lon = s.lng AND p.lat = s.lat
WHERE line_no IS NOT NULL AND direction IS NOT NULL AND stop_seq IS NOT NULL AND stop_name IS NOT NULL
QUALIFY stop_id = max(stop_id) OVER (PARTITION BY line_no, direction, stop_seq)

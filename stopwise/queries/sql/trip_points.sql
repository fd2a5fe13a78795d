-- All pings from the first of a trip's first visit through the first of its last.
SELECT monitor_id, session_ms, trip_no, (ping_no - first_ping + 1)::INT AS point_no, line_no, direction,
    lon, lat, t_ms, c.cell IS NOT NULL AS at_stop
FROM trip_extents
JOIN session_pings USING (monitor_id, session_ms)
LEFT JOIN stop_cells c USING (line_no, cell)
WHERE ping_no BETWEEN first_ping AND last_ping

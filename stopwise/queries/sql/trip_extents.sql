-- A trip ends two visits after an unsteady sign that the rule meets with a direction set.
WITH ends AS (
    SELECT monitor_id, session_ms, line_no, direction,
        coalesce(start_no, visit_no) AS first_visit, visit_no + 2 AS last_visit,
        row_number() OVER (PARTITION BY monitor_id, session_ms ORDER BY visit_no)::INT AS trip_no
    FROM visit_scan JOIN signed_visits USING (monitor_id, session_ms, visit_no)
    WHERE sign = 2 AND direction IS NOT NULL
)
SELECT e.*, a.t_ms AS start_ms, b.t_ms AS end_ms, a.ping_no AS first_ping, b.ping_no AS last_ping
FROM ends e
JOIN signed_visits a ON a.monitor_id = e.monitor_id AND a.session_ms = e.session_ms AND a.visit_no = first_visit
JOIN signed_visits b ON b.monitor_id = e.monitor_id AND b.session_ms = e.session_ms AND b.visit_no = last_visit

-- Every visit that the cutting rule gets to, with the direction and the start of the trip at that moment.
WITH RECURSIVE scan (monitor_id, session_ms, visit_no, direction, start_no) AS (
    SELECT monitor_id, session_ms, visit_no, NULL::INT, NULL::INT FROM signed_visits WHERE visit_no = 1
    UNION ALL
    SELECT monitor_id, session_ms,
        visit_no + IF(sign = 2 OR sign <> direction, 2, 1),
        IF(sign = 2, direction, sign),
        IF(sign = 2 OR direction IS NULL, NULL, coalesce(start_no, visit_no))
    FROM scan JOIN signed_visits USING (monitor_id, session_ms, visit_no)
    WHERE sign IS NOT NULL
)
SELECT * FROM scan

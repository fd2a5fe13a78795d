-- The extent and size of each session.
SELECT monitor_id, session_ms, max(t_ms) AS end_ms, count(*) AS pings FROM session_pings GROUP BY ALL

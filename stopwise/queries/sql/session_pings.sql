-- Pings numbered within their session. A silence of more than an hour starts one, and it needs four pings.
WITH gaps AS (
    SELECT *, t_ms - lag(t_ms) OVER (PARTITION BY monitor_id ORDER BY t_ms) AS gap_ms FROM clean_pings
), started AS (
    SELECT *, max(t_ms) FILTER (gap_ms IS NULL OR gap_ms > 3600000) OVER track AS session_ms
    FROM gaps
    WINDOW track AS (PARTITION BY monitor_id ORDER BY t_ms)
)
SELECT monitor_id, session_ms, t_ms, lon, lat, cell,
    row_number() OVER (PARTITION BY monitor_id, session_ms ORDER BY t_ms, lon, lat) AS ping_no
FROM started LEFT JOIN position_cells USING (lon, lat)
QUALIFY count(*) OVER (PARTITION BY monitor_id, session_ms) >= 4

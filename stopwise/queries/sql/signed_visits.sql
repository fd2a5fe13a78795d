-- The first ping of each run in one of the line's cells. The sign is 0 if the distance to the terminal falls
-- twice from there, 1 if it rises twice, and otherwise 2. Distances follow Lambert's formula.
WITH firsts AS (
    SELECT *, 1 / 298.257223563e0 AS f,
        atan((1 - f) * tan(radians(lat))) AS b1, atan((1 - f) * tan(radians(last_lat))) AS b2,
        sin((b2 - b1) / 2) ^ 2 + cos(b1) * cos(b2) * sin(radians(last_lng - lon) / 2) ^ 2 AS haversine
    FROM session_pings
    JOIN vehicle_lines USING (monitor_id)
    JOIN line_terminals USING (line_no)
    JOIN stop_cells USING (line_no, cell)
    QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY monitor_id, session_ms ORDER BY ping_no)
), measured AS (
    SELECT *, 2 * asin(sqrt(haversine)) AS arc,
        (arc - sin(arc)) * (sin((b1 + b2) / 2) * cos((b2 - b1) / 2)) ^ 2 / (1 - haversine) AS x,
        (arc + sin(arc)) * (cos((b1 + b2) / 2) * sin((b2 - b1) / 2)) ^ 2 / haversine AS y,
        IF(arc = 0, 0, 6378137 * (arc - f / 2 * (x + y))) AS here
    FROM firsts
), triples AS (
    SELECT *, row_number() OVER visits AS visit_no, lead(here) OVER visits AS middle, lead(here, 2) OVER visits AS there
    FROM measured
    WINDOW visits AS (PARTITION BY monitor_id, session_ms ORDER BY ping_no)
)
SELECT monitor_id, session_ms, visit_no::INT AS visit_no, line_no, ping_no, t_ms,
    CASE WHEN there IS NULL THEN NULL
        WHEN here > middle AND middle > there THEN 0
        WHEN here < middle AND middle < there THEN 1
        ELSE 2 END AS sign
FROM triples

-- The hits, with missed stops filled and both ends extended wherever a hop takes less than ten minutes.
WITH legs AS (
    SELECT *, lead(stop_seq) OVER trip - stop_seq::BIGINT AS rise,
        (lead(t_ms) OVER trip - t_ms) // greatest(rise, 1) AS hop_ms
    FROM trip_stop_hits
    WINDOW trip AS (PARTITION BY monitor_id, session_ms, trip_no ORDER BY hit_no)
), steps AS (
    SELECT *, unnest(range(IF(hop_ms < 600000, rise, 1))) AS step FROM legs WHERE coalesce(rise > 0, true)
), body AS (
    SELECT monitor_id, session_ms, trip_no, line_no, direction, hit_no, step, stop_seq + step AS stop_seq,
        t_ms + step * coalesce(hop_ms, 0) AS t_ms, IF(step = 0, 'observed', 'filled') AS source
    FROM steps
), paces AS (
    SELECT *, IF(lag(t_ms) OVER trip IS NULL, lead(t_ms) OVER trip - t_ms, NULL) AS head_ms,
        IF(lead(t_ms) OVER trip IS NULL, t_ms - lag(t_ms) OVER trip, NULL) AS tail_ms
    FROM body
    WINDOW trip AS (PARTITION BY monitor_id, session_ms, trip_no ORDER BY hit_no, step)
), entries AS (
    SELECT * FROM body
    UNION ALL
    SELECT monitor_id, session_ms, trip_no, line_no, direction, hit_no, s.stop_seq - p.stop_seq AS away, s.stop_seq,
        t_ms + away * coalesce(head_ms, tail_ms), IF(away < 0, 'head', 'tail')
    FROM paces p JOIN listed_stops s USING (line_no, direction)
    WHERE head_ms < 600000 AND away < 0 AND s.stop_seq >= 1 OR tail_ms < 600000 AND away > 0
)
SELECT monitor_id, session_ms, trip_no,
    row_number() OVER (PARTITION BY monitor_id, session_ms, trip_no ORDER BY hit_no, step)::INT AS arrival_no,
    line_no, direction, stop_seq::INT AS stop_seq, stop_name, t_ms, source
FROM entries JOIN listed_stops USING (line_no, direction, stop_seq)

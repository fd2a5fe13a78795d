-- The wait after each event but the last, at stops with three events or more.
SELECT line_no, prev_stop, stop_name, row_number() OVER events AS wait_no, t_ms AS arrival_ms,
    lead(t_ms) OVER events - t_ms AS wait_ms
FROM stop_events
WHERE line_no <> ''
WINDOW events AS (PARTITION BY line_no, prev_stop, stop_name ORDER BY t_ms)
QUALIFY wait_ms IS NOT NULL AND count(*) OVER (PARTITION BY line_no, prev_stop, stop_name) >= 3

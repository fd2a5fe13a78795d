-- Each line's links between the cells of successive stops, named after the last such pair.
WITH pairs AS (
    SELECT line_no, direction, stop_seq, cell AS from_cell, stop_name AS from_stop,
        lead(cell) OVER stops AS to_cell, lead(stop_name) OVER stops AS to_stop
    FROM listed_stops
    WINDOW stops AS (PARTITION BY line_no, direction ORDER BY stop_seq)
)
SELECT line_no, from_cell, to_cell, from_stop, to_stop
FROM pairs
WHERE to_cell IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_no, from_cell, to_cell ORDER BY direction DESC, stop_seq DESC) = 1

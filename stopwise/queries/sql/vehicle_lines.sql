-- One line per tracker: the least as text.
SELECT monitor_id, min(line_no) AS line_no, count(DISTINCT line_no) AS line_count, count(*) AS buses
FROM bus_fleet
WHERE monitor_id <> '' AND line_no IS NOT NULL
GROUP BY monitor_id

-- How often each listed stop's time was seen, filled in or extrapolated.
SELECT line_no, direction, stop_seq, stop_name,
    count(*) FILTER (source = 'observed') AS observed,
    count(*) FILTER (source = 'filled') AS filled,
    count(*) FILTER (source IN ('head', 'tail')) AS extrapolated,
    observed / nullif(count(source), 0) AS detection_rate
FROM listed_stops LEFT JOIN stop_arrivals USING (line_no, direction, stop_seq, stop_name)
GROUP BY line_no, direction, stop_seq, stop_name

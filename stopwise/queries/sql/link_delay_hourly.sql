-- Per link and hour, the share of runs that took more than 1.5 times the fastest.
SELECT line_no, from_stop, to_stop, hour, std_ms, count(*) AS runs, (sum(duration_ms) // count(*))::BIGINT AS avg_ms,
    count(*) FILTER (2 * duration_ms > 3 * std_ms) / count(*) AS rate, max(service_date) AS last_date
FROM rated_runs
GROUP BY line_no, from_stop, to_stop, hour, std_ms

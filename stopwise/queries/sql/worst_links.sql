-- For each date, the twenty links that lose the most time against their fastest run.
WITH losses AS (
    SELECT service_date, line_no, from_stop, to_stop, count(*) AS runs, sum(duration_ms - std_ms)::BIGINT AS lost_ms
    FROM rated_runs
    GROUP BY ALL
)
SELECT service_date,
    row_number() OVER (PARTITION BY service_date ORDER BY lost_ms DESC, line_no, from_stop, to_stop)::INT AS place,
    line_no, from_stop, to_stop, runs, lost_ms
FROM losses
QUALIFY place <= 20

-- Each run with the date and hour of its end, and its link's fastest time.
SELECT *, epoch_ms(to_ms)::DATE AS service_date, hour(epoch_ms(to_ms))::INT AS hour,
    min(duration_ms) OVER (PARTITION BY line_no, from_stop, to_stop) AS std_ms
FROM link_runs

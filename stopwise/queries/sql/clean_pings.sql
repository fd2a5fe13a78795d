-- The records that have a tracker, a finite decimal position and a real time.
WITH typed AS (
    SELECT record_id, monitor_id, TRY_CAST(trim(r.lon) AS DOUBLE) AS lon, TRY_CAST(trim(r.lat) AS DOUBLE) AS lat,
        epoch_ms(try_strptime(send_date, '%b %d, %Y %I:%M:%S %p')) AS t_ms
    FROM gps_records r
    WHERE monitor_id <> ''
        AND regexp_full_match(r.lon, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND regexp_full_match(r.lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND regexp_full_match(send_date, '[A-Za-z]{3} \d\d?, \d{4} \d\d?:\d\d:\d\d [AaPp][Mm]')
        AND send_date NOT LIKE '%, 0000 %'
)
SELECT * FROM typed WHERE isfinite(lon) AND isfinite(lat) AND t_ms IS NOT NULL

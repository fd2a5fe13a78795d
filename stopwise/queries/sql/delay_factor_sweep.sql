-- Each line's share of late runs under five delay factors.
SELECT line_no, factor_pct, count(*) AS runs, count(*) FILTER (100 * duration_ms > factor_pct * std_ms) AS late_runs,
    late_runs / runs AS rate
FROM (SELECT *, unnest([110, 125, 150, 200, 300]) AS factor_pct FROM rated_runs)
GROUP BY line_no, factor_pct

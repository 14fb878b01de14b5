WITH reports AS (SELECT province_id, date_time FROM populations WHERE epoch(date_time) % 28800 = 0),
slots AS (SELECT unnest(generate_series(min(date_time), max(date_time), INTERVAL 8 HOUR)) AS date_time FROM reports),
silent AS (
    SELECT *, epoch(date_time) / 28800 - row_number() OVER (PARTITION BY province_id ORDER BY date_time) AS run
    FROM (SELECT province_id, date_time FROM province_lookup, slots EXCEPT SELECT * FROM reports)
)
SELECT province_id, min(date_time) AS gap_start, max(date_time) AS gap_end, count(*) AS n_slots
FROM silent GROUP BY province_id, run

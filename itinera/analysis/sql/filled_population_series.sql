WITH reports AS (SELECT province_id, date_time, n_crisis FROM populations WHERE epoch(date_time) % 28800 = 0),
slots AS (
    SELECT province_id, unnest(generate_series(min(date_time), max(date_time), INTERVAL 8 HOUR)) AS date_time
    FROM reports GROUP BY province_id
)
SELECT s.province_id, s.date_time,
    a.n_crisis + coalesce(
        (b.n_crisis - a.n_crisis) * epoch(s.date_time - a.date_time) / nullif(epoch(b.date_time - a.date_time), 0), 0
    ) AS n_crisis,
    a.date_time <> s.date_time AS filled
FROM slots s
ASOF JOIN reports a ON a.province_id = s.province_id AND s.date_time >= a.date_time
ASOF JOIN reports b ON b.province_id = s.province_id AND s.date_time <= b.date_time

WITH low AS (
    SELECT *, epoch(date_time) / 28800 - row_number() OVER (PARTITION BY province_id ORDER BY date_time) AS run
    FROM populations WHERE epoch(date_time) % 28800 = 0 AND n_baseline > 0 AND 100 * n_crisis < 85 * n_baseline
)
SELECT province_id, min(date_time) AS run_start, min(date_time) + INTERVAL 16 HOUR AS alert_time, count(*) AS n_slots
FROM low GROUP BY province_id, run HAVING count(*) >= 3

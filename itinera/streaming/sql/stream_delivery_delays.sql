WITH delays AS (
    SELECT date_time, epoch_us(delivered_at) - epoch_us(date_time) AS micros,
        time_bucket(INTERVAL 8 HOUR, delivered_at) - to_hours(unnest([0, 8, 16])) AS window_start
    FROM movement_typed WHERE date_time IS NOT NULL
)
SELECT window_start, count(*) AS n_rows, count(*) FILTER (micros > 72 * 3600e6) AS n_late,
    floor(max(micros) / 1e6)::BIGINT AS max_delay_seconds, min(date_time) AS oldest_time, max(date_time) AS newest_time
FROM delays GROUP BY window_start

WITH ranked AS (
    SELECT *, total / sum(total) OVER (PARTITION BY week_start, start_id) AS share,
        (row_number() OVER (PARTITION BY week_start, start_id ORDER BY total DESC, end_id))::INT AS end_rank
    FROM week_trips
)
SELECT r.week_start, r.start_id, r.end_rank, r.end_id, r.total AS n_crisis, r.share, b.end_rank AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.week_start = r.week_start - 7 AND b.start_id = r.start_id AND b.end_id = r.end_id
WHERE r.end_rank <= 5

WITH copied AS (
    SELECT date_time::DATE AS date, n_crisis::DOUBLE AS n,
        (SELECT count(*) FROM id_aliases WHERE alias = start_polygon_id)
        * (SELECT count(*) FROM id_aliases WHERE alias = end_polygon_id) AS copies
    FROM movement
)
SELECT date, sum(n) AS raw_total,
    coalesce(sum(n) FILTER (copies = 0), 0) AS unmapped_total,
    coalesce(sum(n * (copies - 1)) FILTER (copies > 1), 0) AS doubled_total,
    sum(n * copies) AS mapped_total,
    coalesce((SELECT sum(n_crisis) FROM flows WHERE flows.date = copied.date), 0)::BIGINT AS rounded_total
FROM copied GROUP BY date

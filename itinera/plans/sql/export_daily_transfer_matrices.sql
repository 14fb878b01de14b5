SELECT date, count(*) AS n_cells, count(DISTINCT start_id) AS n_origins, count(DISTINCT end_id) AS n_destinations,
    sum(n_crisis)::BIGINT AS n_crisis, coalesce(sum(share) FILTER (start_id = end_id), 0) AS trace
FROM day_shares GROUP BY date

SELECT p.date_time, province_id, coalesce(sum(f.n_crisis) FILTER (start_id <> end_id), 0)::BIGINT AS outflow,
    p.n_crisis AS population, CASE WHEN p.n_crisis > 0 THEN outflow / p.n_crisis END AS outflow_per_head
FROM populations p JOIN flows f ON f.date_time = p.date_time AND start_id = province_id
GROUP BY p.date_time, province_id, p.n_crisis

WITH shares AS (SELECT *, total / sum(total) OVER (PARTITION BY week_start, start_id) AS share FROM week_trips)
SELECT s.week_start, s.start_id, count(*) AS n_destinations, exp(-sum(share * ln(share))) AS effective_destinations,
    sum(least(s.total, coalesce(back.total, 0))) / sum(s.total) AS reciprocity
FROM shares s
LEFT JOIN week_trips back ON back.week_start = s.week_start AND back.start_id = s.end_id AND back.end_id = s.start_id
GROUP BY ALL

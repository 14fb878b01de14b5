SELECT own.date, start_id, end_id,
    own.n_crisis / nullif(sum(near.n_crisis), 0) AS n_crisis_7ddprob,
    own.n_baseline / nullif(sum(near.n_baseline), 0) AS n_baseline_7ddprob
FROM day_flows own JOIN day_flows near USING (start_id, end_id)
WHERE abs(near.date - own.date) <= 3
GROUP BY own.date, start_id, end_id, own.n_crisis, own.n_baseline

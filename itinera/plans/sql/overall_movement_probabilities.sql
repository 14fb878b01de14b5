WITH origins AS (SELECT start_id, sum(n_crisis) AS crisis, sum(n_baseline) AS baseline FROM flows GROUP BY ALL)
SELECT start_id, end_id,
    sum(n_crisis) / nullif(crisis, 0) AS n_crisis_prob, sum(n_baseline) / nullif(baseline, 0) AS n_baseline_prob
FROM flows JOIN origins USING (start_id)
GROUP BY start_id, end_id, crisis, baseline

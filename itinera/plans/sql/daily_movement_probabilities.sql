WITH origins AS (SELECT date, start_id, sum(n_crisis) AS crisis, sum(n_baseline) AS baseline FROM flows GROUP BY ALL)
SELECT date, start_id, end_id,
    n_crisis / nullif(crisis, 0) AS n_crisis_prob, n_baseline / nullif(baseline, 0) AS n_baseline_prob
FROM day_flows JOIN origins USING (date, start_id)

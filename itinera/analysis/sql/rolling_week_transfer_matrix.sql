WITH spans AS (
    SELECT own.date, start_id, end_id, sum(n_crisis) AS crisis, sum(n_baseline) AS baseline
    FROM (SELECT DISTINCT date, start_id FROM flows) own JOIN day_flows near USING (start_id)
    WHERE abs(near.date - own.date) <= 3 GROUP BY ALL
)
SELECT date, start_id, end_id,
    crisis / nullif(sum(crisis) OVER origin, 0) AS n_crisis_prob,
    baseline / nullif(sum(baseline) OVER origin, 0) AS n_baseline_prob
FROM spans WINDOW origin AS (PARTITION BY date, start_id)

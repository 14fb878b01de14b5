WITH balance AS (
    SELECT date, province_id, sum(arrived)::BIGINT AS inflow, sum(departed)::BIGINT AS outflow
    FROM (
        SELECT date, end_id AS province_id, n_crisis AS arrived, 0 AS departed FROM flows WHERE start_id <> end_id
        UNION ALL SELECT date, start_id, 0, n_crisis FROM flows WHERE start_id <> end_id
    )
    GROUP BY ALL
)
SELECT *, inflow - outflow AS net_flow,
    (sum(inflow - outflow) OVER (PARTITION BY province_id ORDER BY date))::BIGINT AS running_net
FROM balance

WITH travel AS (
    SELECT date, province_id,
        coalesce(sum(n_crisis) FILTER (start_id = end_id), 0)::BIGINT AS n_stay,
        coalesce(sum(n_crisis) FILTER (end_id <> province_id), 0)::BIGINT AS outflow,
        coalesce(sum(n_crisis) FILTER (start_id <> province_id), 0)::BIGINT AS inflow
    FROM (SELECT *, unnest(list_distinct([start_id, end_id])) AS province_id FROM day_flows)
    GROUP BY ALL
)
SELECT date, province_id, population, n_stay, outflow, inflow, cases
FROM travel FULL JOIN day_populations USING (date, province_id) FULL JOIN day_cases USING (date, province_id)

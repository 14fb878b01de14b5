WITH rates AS (
    SELECT date, province_id AS start_id, cases / population AS rate
    FROM day_cases JOIN day_populations USING (date, province_id) WHERE population > 0
)
SELECT date, end_id AS province_id, sum(n_crisis)::BIGINT AS inflow,
    coalesce(sum(n_crisis) FILTER (rate IS NOT NULL), 0)::BIGINT AS covered_inflow,
    sum(n_crisis * rate) AS imported_cases
FROM day_flows LEFT JOIN rates USING (date, start_id) WHERE start_id <> end_id GROUP BY ALL

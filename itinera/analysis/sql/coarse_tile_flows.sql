WITH slots AS (
    SELECT date_time, left(start_quadkey, 11) AS origin, left(end_quadkey, 11) AS target,
        round_even(sum(n_crisis), 0) AS crisis, round_even(sum(n_baseline), 0) AS baseline
    FROM tile_movement
    WHERE regexp_full_match(start_quadkey, '[0-3]{14}') AND regexp_full_match(end_quadkey, '[0-3]{14}')
    GROUP BY ALL
),
days AS (
    SELECT date_time::DATE AS date, origin AS start_quadkey, target AS end_quadkey,
        sum(crisis)::BIGINT AS n_crisis, sum(baseline)::BIGINT AS n_baseline
    FROM slots GROUP BY ALL
)
SELECT *, n_crisis / nullif(sum(n_crisis) OVER (PARTITION BY date, start_quadkey), 0) AS n_crisis_prob FROM days

WITH totals AS (
    SELECT date, start_id AS province_id,
        coalesce(sum(n_crisis) FILTER (start_id = end_id), 0)::BIGINT AS n_stay,
        coalesce(sum(n_crisis) FILTER (start_id <> end_id), 0)::BIGINT AS n_away
    FROM flows GROUP BY ALL
)
SELECT totals.*, n_stay / nullif(n_stay + n_away, 0) AS stay_share, mobility_ratio
FROM totals LEFT JOIN ratios USING (date, province_id)

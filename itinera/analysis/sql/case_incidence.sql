WITH usual AS (
    SELECT province_id, date, sum(n_baseline) AS total, count(*) AS n
    FROM populations WHERE n_baseline IS NOT NULL GROUP BY ALL
),
rates AS (
    SELECT c.date, c.province_id, cases, total / n AS residents,
        CASE WHEN total > 0 THEN 100000 * cases * n / total END AS incidence
    FROM day_cases c ASOF LEFT JOIN usual u ON u.province_id = c.province_id AND c.date >= u.date
)
SELECT *, CASE WHEN incidence IS NOT NULL THEN rank() OVER (PARTITION BY date ORDER BY incidence DESC NULLS LAST) END
    AS incidence_rank
FROM rates

WITH low AS (
    SELECT *, date - (row_number() OVER (PARTITION BY province_id ORDER BY date))::INT AS run
    FROM ratios WHERE mobility_ratio < 3 / 5
)
SELECT province_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
    min(mobility_ratio) AS lowest_ratio, first(date ORDER BY mobility_ratio, date) AS lowest_date
FROM low GROUP BY province_id, run HAVING count(*) >= 3

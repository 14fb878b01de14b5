WITH latest AS (
    SELECT * FROM colocation
    QUALIFY row_number() OVER (
        PARTITION BY date_time, polygon1_id, polygon2_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC
    ) = 1
),
pairs AS (
    SELECT date_time::DATE AS date, one.province_id, other.province_id AS source_id, avg(link_value) AS link_value
    FROM latest JOIN id_aliases one ON one.alias = polygon1_id JOIN id_aliases other ON other.alias = polygon2_id
    GROUP BY ALL
),
weekly_cases AS (
    SELECT province_id AS source_id, date_trunc('week', date) AS week, avg(cases) AS cases
    FROM latest_day_cases GROUP BY ALL
)
SELECT date, province_id,
    sum(link_value * cases) FILTER (province_id = pairs.source_id) AS home_exposure,
    sum(link_value * cases) FILTER (province_id <> pairs.source_id) AS outside_exposure,
    count(cases) FILTER (province_id <> pairs.source_id) AS n_sources,
    count(cases) / count(*) AS known_share
FROM pairs LEFT JOIN weekly_cases ON weekly_cases.source_id = pairs.source_id AND week = date_trunc('week', date)
GROUP BY ALL

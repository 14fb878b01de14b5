WITH latest AS (
    SELECT * FROM movement
    QUALIFY row_number() OVER (
        PARTITION BY date_time, start_polygon_id, end_polygon_id
        ORDER BY delivered_at DESC, file_name DESC, line_no DESC
    ) = 1
),
slots AS (
    SELECT date_time, origin.province_id AS start_id, target.province_id AS end_id,
        round_even(sum(n_crisis), 0) AS n_crisis, round_even(sum(n_baseline), 0) AS n_baseline
    FROM latest
    JOIN id_aliases origin ON origin.alias = start_polygon_id
    JOIN id_aliases target ON target.alias = end_polygon_id
    GROUP BY ALL
)
SELECT date_time::DATE AS date, start_id, end_id,
    sum(n_crisis)::BIGINT AS n_crisis, sum(n_baseline)::BIGINT AS n_baseline
FROM slots GROUP BY ALL

WITH keyed AS (
    SELECT 'movement_start' AS source, 'id' AS kind, start_polygon_id AS key, n_crisis AS value, date_time FROM movement
    UNION ALL SELECT 'movement_end', 'id', end_polygon_id, n_crisis, date_time FROM movement
    UNION ALL SELECT 'population', 'name', polygon_name, n_crisis, date_time FROM presence
    UNION ALL SELECT 'health', 'health', province, casi_media7gg, date_time FROM health
)
SELECT source, coalesce(key, '') AS raw_key, count(*) AS n_rows, sum(value) AS amount,
    min(date_time)::DATE AS first_date, max(date_time)::DATE AS last_date
FROM keyed ANTI JOIN aliases ON alias_kind = kind AND alias = key
GROUP BY ALL

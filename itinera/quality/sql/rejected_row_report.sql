SELECT source, outcome, count(*) AS n_rows, count(DISTINCT file_name) AS n_files
FROM (
    SELECT 'movement_rows' AS source, outcome, file_name FROM movement_checked
    UNION ALL SELECT 'population_rows', outcome, file_name FROM presence_checked
    UNION ALL SELECT 'health_rows', outcome, file_name FROM health_checked
    UNION ALL SELECT 'colocation_rows', outcome, file_name FROM colocation_checked
    UNION ALL SELECT 'tile_population_rows', outcome, file_name FROM tile_presence_checked
    UNION ALL SELECT 'tile_movement_rows', outcome, file_name FROM tile_movement_checked
)
GROUP BY ALL

SELECT *, date IN (
    SELECT date_time::DATE FROM movement
    WHERE delivered_at >= TIMESTAMP '2024-03-10 00:00:00'
        AND start_polygon_id IN (SELECT alias FROM id_aliases) AND end_polygon_id IN (SELECT alias FROM id_aliases)
) AS refreshed
FROM day_flows

WITH trips AS (
    SELECT date_time::DATE AS date, n_crisis, n_baseline,
        2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) AS km
    FROM movement
    LEFT JOIN placed_regions a ON a.polygon_id = start_polygon_id
    LEFT JOIN placed_regions b ON b.polygon_id = end_polygon_id
    WHERE start_polygon_id <> end_polygon_id
)
SELECT date,
    CASE WHEN km IS NULL THEN 'unknown' WHEN km < 10 THEN 'under_10' WHEN km < 25 THEN '10_to_25'
        WHEN km < 100 THEN '25_to_100' ELSE 'from_100' END AS band,
    count(*) AS n_rows, sum(n_crisis) AS n_crisis, sum(n_baseline) AS n_baseline, sum(n_crisis * km) AS person_km
FROM trips GROUP BY ALL

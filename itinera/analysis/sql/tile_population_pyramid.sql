SELECT date_time, zoom, left(tile, zoom) AS quadkey, count(DISTINCT tile) AS n_tiles,
    sum(n_crisis) AS n_crisis, sum(n_baseline) AS n_baseline
FROM (SELECT date_time, quadkey AS tile, n_crisis, n_baseline, unnest([6, 8, 10, 12]) AS zoom FROM tile_presence)
WHERE regexp_full_match(tile, '[0-3]{14}') GROUP BY ALL

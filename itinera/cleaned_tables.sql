-- The cleaned, consolidated tables that the SQL equivalents of the queries start from (DuckDB).
WITH allowed AS (
    SELECT DISTINCT province
    FROM (SELECT unnest(string_split(name_list, ',')) AS province FROM province_allow_list)
    WHERE province <> ''
),
lookup_cells AS (
    SELECT 'id' AS alias_kind, fb_province_id AS cell, province_id FROM province_lookup
    UNION ALL SELECT 'name', fb_province_name, province_id FROM province_lookup
    UNION ALL SELECT 'health', iss_province_name, province_id FROM province_lookup
),
aliases AS (SELECT alias_kind, unnest(string_split(cell, '|')) AS alias, province_id FROM lookup_cells),
id_aliases AS (SELECT alias, province_id FROM aliases WHERE alias_kind = 'id'),
name_aliases AS (SELECT alias, province_id FROM aliases WHERE alias_kind = 'name'),
health_aliases AS (SELECT alias, province_id FROM aliases WHERE alias_kind = 'health'),
movement_typed AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(r.date_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d')
            THEN TRY_CAST(r.date_time AS TIMESTAMP) END AS date_time,
        nullif(r.start_polygon_id, '') AS start_polygon_id,
        nullif(r.end_polygon_id, '') AS end_polygon_id,
        CASE WHEN regexp_full_match(r.n_baseline, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_baseline AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_baseline AS REAL) END AS n_baseline,
        CASE WHEN regexp_full_match(r.n_crisis, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_crisis AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_crisis AS REAL) END AS n_crisis,
        coalesce(r.country = 'IT', false) AS in_scope,
        coalesce(r.n_crisis, '') <> '' AS has_measure,
        (coalesce(r.n_baseline, '') <> '')::INT + (coalesce(r.n_crisis, '') <> '')::INT AS n_given
    FROM movement_rows r
),
movement_checked AS (
    SELECT *, CASE
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN NOT has_measure THEN 'no_measure'
        WHEN date_time IS NULL THEN 'bad_time'
        WHEN n_given > (n_baseline IS NOT NULL)::INT + (n_crisis IS NOT NULL)::INT THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM movement_typed
),
movement AS (SELECT * FROM movement_checked WHERE outcome = 'kept'),
presence_typed AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(r.date_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d')
            THEN TRY_CAST(r.date_time AS TIMESTAMP) END AS date_time,
        nullif(r.polygon_name, '') AS polygon_name,
        CASE WHEN regexp_full_match(r.n_baseline, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_baseline AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_baseline AS REAL) END AS n_baseline,
        CASE WHEN regexp_full_match(r.n_crisis, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_crisis AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_crisis AS REAL) END AS n_crisis,
        CASE WHEN regexp_full_match(r.density_baseline, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.density_baseline AS DOUBLE)) < 1e9
            THEN TRY_CAST(r.density_baseline AS REAL) END AS density_baseline,
        CASE WHEN regexp_full_match(r.density_crisis, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.density_crisis AS DOUBLE)) < 1e9
            THEN TRY_CAST(r.density_crisis AS REAL) END AS density_crisis,
        coalesce(r.country = 'IT', false) AS in_scope,
        coalesce(r.n_crisis, '') <> '' AS has_measure,
        (coalesce(r.n_baseline, '') <> '')::INT + (coalesce(r.n_crisis, '') <> '')::INT
            + (coalesce(r.density_baseline, '') <> '')::INT + (coalesce(r.density_crisis, '') <> '')::INT AS n_given
    FROM population_rows r
),
presence_checked AS (
    SELECT *, CASE
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN NOT has_measure THEN 'no_measure'
        WHEN date_time IS NULL THEN 'bad_time'
        WHEN n_given > (n_baseline IS NOT NULL)::INT + (n_crisis IS NOT NULL)::INT
            + (density_baseline IS NOT NULL)::INT + (density_crisis IS NOT NULL)::INT THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM presence_typed
),
presence AS (SELECT * FROM presence_checked WHERE outcome = 'kept'),
tile_presence_typed AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(r.date_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d')
            THEN TRY_CAST(r.date_time AS TIMESTAMP) END AS date_time,
        nullif(r.quadkey, '') AS quadkey,
        CASE WHEN regexp_full_match(r.n_baseline, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_baseline AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_baseline AS REAL) END AS n_baseline,
        CASE WHEN regexp_full_match(r.n_crisis, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_crisis AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_crisis AS REAL) END AS n_crisis,
        CASE WHEN regexp_full_match(r.density_baseline, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.density_baseline AS DOUBLE)) < 1e9
            THEN TRY_CAST(r.density_baseline AS REAL) END AS density_baseline,
        CASE WHEN regexp_full_match(r.density_crisis, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.density_crisis AS DOUBLE)) < 1e9
            THEN TRY_CAST(r.density_crisis AS REAL) END AS density_crisis,
        coalesce(r.country = 'IT', false) AS in_scope,
        coalesce(r.n_crisis, '') <> '' AS has_measure,
        (coalesce(r.n_baseline, '') <> '')::INT + (coalesce(r.n_crisis, '') <> '')::INT
            + (coalesce(r.density_baseline, '') <> '')::INT + (coalesce(r.density_crisis, '') <> '')::INT AS n_given
    FROM tile_population_rows r
),
tile_presence_checked AS (
    SELECT *, CASE
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN NOT has_measure THEN 'no_measure'
        WHEN date_time IS NULL THEN 'bad_time'
        WHEN n_given > (n_baseline IS NOT NULL)::INT + (n_crisis IS NOT NULL)::INT
            + (density_baseline IS NOT NULL)::INT + (density_crisis IS NOT NULL)::INT THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM tile_presence_typed
),
tile_presence AS (SELECT * FROM tile_presence_checked WHERE outcome = 'kept'),
tile_movement_typed AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(r.date_time, '\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d')
            THEN TRY_CAST(r.date_time AS TIMESTAMP) END AS date_time,
        nullif(r.start_quadkey, '') AS start_quadkey,
        nullif(r.end_quadkey, '') AS end_quadkey,
        CASE WHEN regexp_full_match(r.n_baseline, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_baseline AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_baseline AS REAL) END AS n_baseline,
        CASE WHEN regexp_full_match(r.n_crisis, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.n_crisis AS DOUBLE)) < 1e9 THEN TRY_CAST(r.n_crisis AS REAL) END AS n_crisis,
        coalesce(r.country = 'IT', false) AS in_scope,
        coalesce(r.n_crisis, '') <> '' AS has_measure,
        (coalesce(r.n_baseline, '') <> '')::INT + (coalesce(r.n_crisis, '') <> '')::INT AS n_given
    FROM tile_movement_rows r
),
tile_movement_checked AS (
    SELECT *, CASE
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN NOT has_measure THEN 'no_measure'
        WHEN date_time IS NULL THEN 'bad_time'
        WHEN n_given > (n_baseline IS NOT NULL)::INT + (n_crisis IS NOT NULL)::INT THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM tile_movement_typed
),
tile_movement AS (SELECT * FROM tile_movement_checked WHERE outcome = 'kept'),
colocation_typed AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(regexp_extract(file_name, '([^_]*?)(\.csv)?$', 1), '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(regexp_extract(file_name, '([^_]*?)(\.csv)?$', 1) AS TIMESTAMP) END AS date_time,
        nullif(r.polygon1_id, '') AS polygon1_id,
        nullif(r.polygon2_id, '') AS polygon2_id,
        CASE WHEN regexp_full_match(r.link_value, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.link_value AS DOUBLE)) < 1e9 THEN TRY_CAST(r.link_value AS REAL) END AS link_value,
        coalesce(r.country = 'IT', false) AS in_scope,
        coalesce(r.link_value, '') <> '' AS has_measure,
        (coalesce(r.link_value, '') <> '')::INT AS n_given
    FROM colocation_rows r
),
colocation_checked AS (
    SELECT *, CASE
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN NOT has_measure THEN 'no_measure'
        WHEN date_time IS NULL THEN 'bad_time'
        WHEN n_given > (link_value IS NOT NULL)::INT THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM colocation_typed
),
colocation AS (SELECT * FROM colocation_checked WHERE outcome = 'kept'),
health_typed AS (
    SELECT file_name, line_no, delivered_at,
        CASE WHEN regexp_full_match(r.data, '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(r.data AS TIMESTAMP) END AS date_time,
        CASE WHEN regexp_full_match(r.casi_media7gg, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(r.casi_media7gg AS DOUBLE)) < 1e9
            THEN TRY_CAST(r.casi_media7gg AS REAL) END AS casi_media7gg,
        regexp_extract(file_name, '(?s)^iss_bydate_(.+)_(positivi|ricoveri|terapia_intensiva|deceduti)\.csv$', 1)
            AS province,
        regexp_extract(file_name, '(?s)^iss_bydate_(.+)_(positivi|ricoveri|terapia_intensiva|deceduti)\.csv$', 2)
            AS indicator,
        coalesce(province IN (SELECT allowed.province FROM allowed), false) AS in_scope,
        coalesce(r.casi_media7gg, '') <> '' AS has_measure,
        (coalesce(r.casi_media7gg, '') <> '')::INT AS n_given
    FROM health_rows r
),
health_checked AS (
    SELECT *, CASE
        WHEN NOT in_scope THEN 'out_of_scope'
        WHEN NOT has_measure THEN 'no_measure'
        WHEN date_time IS NULL THEN 'bad_time'
        WHEN n_given > (casi_media7gg IS NOT NULL)::INT THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM health_typed
),
health AS (SELECT * FROM health_checked WHERE outcome = 'kept'),
flows AS (
    SELECT date_time, date_time::DATE AS date, origin.province_id AS start_id, target.province_id AS end_id,
        round_even(sum(n_crisis), 0)::BIGINT AS n_crisis, round_even(sum(n_baseline), 0)::BIGINT AS n_baseline
    FROM movement
    JOIN id_aliases origin ON origin.alias = start_polygon_id
    JOIN id_aliases target ON target.alias = end_polygon_id
    GROUP BY ALL
),
day_flows AS (
    SELECT date, start_id, end_id, sum(n_crisis)::BIGINT AS n_crisis, sum(n_baseline)::BIGINT AS n_baseline
    FROM flows GROUP BY ALL
),
day_shares AS (
    SELECT date, start_id, end_id, n_crisis, n_crisis / sum(n_crisis) OVER (PARTITION BY date, start_id) AS share
    FROM day_flows WHERE n_crisis > 0
),
week_trips AS (
    SELECT date_trunc('week', date)::DATE AS week_start, start_id, end_id, sum(n_crisis)::BIGINT AS total
    FROM flows WHERE start_id <> end_id GROUP BY ALL HAVING total > 0
),
ratios AS (
    SELECT start_id AS province_id, date, sum(n_crisis) / sum(n_baseline) AS mobility_ratio
    FROM flows WHERE start_id <> end_id AND n_baseline IS NOT NULL GROUP BY ALL HAVING sum(n_baseline) > 0
),
populations AS (
    SELECT date_time, date_time::DATE AS date, province_id,
        round_even(sum(n_baseline), 0)::BIGINT AS n_baseline,
        round_even(sum(n_crisis), 0)::BIGINT AS n_crisis,
        round_even(sum(density_baseline), 0)::BIGINT AS density_baseline,
        round_even(sum(density_crisis), 0)::BIGINT AS density_crisis
    FROM presence JOIN name_aliases ON alias = polygon_name GROUP BY ALL
),
day_populations AS (SELECT date, province_id, avg(n_crisis) AS population FROM populations GROUP BY ALL),
indicators AS (
    SELECT indicator, province_id, date_time::DATE AS date, round_even(sum(casi_media7gg), 0)::BIGINT AS cases
    FROM health JOIN health_aliases ON alias = province GROUP BY ALL
),
day_cases AS (SELECT province_id, date, cases FROM indicators WHERE indicator = 'positivi'),
latest_day_cases AS (
    SELECT province_id, date_time::DATE AS date, round_even(sum(casi_media7gg), 0)::BIGINT AS cases
    FROM (
        SELECT * FROM health WHERE indicator = 'positivi'
        QUALIFY row_number() OVER (PARTITION BY province, date_time ORDER BY delivered_at DESC, line_no DESC) = 1
    ) JOIN health_aliases ON alias = province GROUP BY ALL
),
latest_presence AS (
    SELECT DISTINCT * FROM presence
    QUALIFY rank() OVER (PARTITION BY date_time, polygon_name ORDER BY delivered_at DESC, file_name DESC) = 1
),
growths AS (
    SELECT c.*, b.cases AS cases_week_before, CASE WHEN c.cases > 0 AND b.cases > 0 THEN c.cases / b.cases END AS growth
    FROM day_cases c LEFT JOIN day_cases b ON b.province_id = c.province_id AND b.date = c.date - 7
),
links AS (
    SELECT date_time::DATE AS date, one.province_id AS province1_id, other.province_id AS province2_id,
        count(*) AS n_links, avg(link_value) AS link_value
    FROM colocation
    JOIN id_aliases one ON one.alias = polygon1_id
    JOIN id_aliases other ON other.alias = polygon2_id
    GROUP BY ALL
),
regions AS (
    SELECT polygon1_id AS polygon_id, nullif(polygon1_name, '') AS polygon_name,
        CASE WHEN regexp_full_match(latitude_1, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(latitude_1 AS DOUBLE)) < 1e9 THEN TRY_CAST(latitude_1 AS REAL) END AS latitude,
        CASE WHEN regexp_full_match(longitude_1, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(longitude_1 AS DOUBLE)) < 1e9 THEN TRY_CAST(longitude_1 AS REAL) END AS longitude
    FROM colocation_rows WHERE country = 'IT' AND polygon1_id <> ''
    QUALIFY row_number() OVER (PARTITION BY polygon1_id ORDER BY file_name, delivered_at, line_no) = 1
),
tiles AS (
    SELECT quadkey,
        CASE WHEN regexp_full_match(lat, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(lat AS DOUBLE)) < 1e9 THEN TRY_CAST(lat AS REAL) END AS latitude,
        CASE WHEN regexp_full_match(lon, '-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND abs(TRY_CAST(lon AS DOUBLE)) < 1e9 THEN TRY_CAST(lon AS REAL) END AS longitude
    FROM tile_population_rows WHERE country = 'IT' AND quadkey <> ''
    QUALIFY row_number() OVER (PARTITION BY quadkey ORDER BY file_name, delivered_at, line_no) = 1
),
placed_regions AS (
    SELECT * REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude)
    FROM regions WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
placed_tiles AS (
    SELECT * REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude)
    FROM tiles WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)

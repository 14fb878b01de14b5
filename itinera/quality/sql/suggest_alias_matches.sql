-- DuckDB's levenshtein counts bytes, so an edit is tried at each code point instead.
WITH missed AS (
    SELECT polygon_name, trim(lower(strip_accents(polygon_name)), ' ') AS a, count(*) AS n_rows
    FROM population_rows ANTI JOIN name_aliases ON alias = polygon_name
    WHERE country = 'IT' AND polygon_name <> '' GROUP BY ALL
),
known AS (SELECT *, trim(lower(strip_accents(alias)), ' ') AS b FROM name_aliases WHERE alias <> ''),
tries AS (SELECT *, unnest(range(length(a) + 1)) AS i FROM missed JOIN known ON abs(length(a) - length(b)) <= 1),
best AS (
    SELECT polygon_name, alias, province_id, (a <> b)::INT AS distance
    FROM tries
    WHERE left(a, i) = left(b, i)
        AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2)) OR substr(a, i + 1) = substr(b, i + 2))
    QUALIFY row_number() OVER (PARTITION BY polygon_name ORDER BY distance, alias, province_id) = 1
)
SELECT polygon_name, n_rows, alias, province_id, distance FROM missed LEFT JOIN best USING (polygon_name)

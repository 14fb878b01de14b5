WITH totals AS (
    SELECT date_time, quadkey, sum(n_crisis) AS n FROM tile_presence
    WHERE regexp_full_match(quadkey, '[0-3]{14}') GROUP BY ALL
),
digits AS (SELECT quadkey, unnest(range(1, 15)) AS i FROM (SELECT DISTINCT quadkey FROM totals)),
grid AS (
    SELECT quadkey, sum((quadkey[i] IN ('1', '3'))::INT << (14 - i))::INT AS x,
        sum((quadkey[i] IN ('2', '3'))::INT << (14 - i))::INT AS y
    FROM digits GROUP BY quadkey
),
placed AS (SELECT * FROM totals JOIN grid USING (quadkey))
SELECT date_time, own.quadkey, own.n AS n_crisis, (count(*) - 1)::INT AS n_neighbours, sum(near.n) AS area_crisis
FROM placed own JOIN placed near USING (date_time)
WHERE abs(own.x - near.x) <= 1 AND abs(own.y - near.y) <= 1 AND own.n > 0
GROUP BY date_time, own.quadkey, own.n HAVING count(*) FILTER (near.n >= own.n) = 1

WITH RECURSIVE trips AS (
    SELECT start_id, end_id, sum(n_crisis) AS total FROM flows WHERE start_id <> end_id GROUP BY ALL HAVING total > 0
),
strong AS (SELECT start_id, end_id FROM trips QUALIFY 5 * total >= sum(total) OVER (PARTITION BY start_id)),
ties AS (SELECT start_id AS one, end_id AS other FROM strong UNION SELECT end_id, start_id FROM strong),
reach(province_id, reached) AS (
    SELECT id, id FROM (SELECT DISTINCT unnest([start_id, end_id]) AS id FROM flows)
    UNION SELECT province_id, other FROM reach JOIN ties ON one = reached
)
SELECT province_id, min(reached) AS basin_id, count(*) AS basin_size FROM reach GROUP BY province_id

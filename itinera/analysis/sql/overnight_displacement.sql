WITH nights AS (
    SELECT date_time::DATE AS date, province_id, sum(n_baseline) AS usual, sum(n_crisis) AS seen
    FROM latest_presence JOIN name_aliases ON alias = polygon_name
    WHERE date_time = date_time::DATE AND n_baseline > 0
    GROUP BY ALL
),
country AS (SELECT date, sum(seen) / sum(usual) AS coverage FROM nights GROUP BY ALL HAVING coverage > 0)
SELECT date, province_id, seen / coverage / usual AS presence_ratio, (presence_ratio - 1) * usual AS gained
FROM nights LEFT JOIN country USING (date)

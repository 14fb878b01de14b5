SELECT province_id, own.date, own.mobility_ratio, median(near.mobility_ratio) AS typical_ratio,
    CASE WHEN own.mobility_ratio > 2 * typical_ratio THEN 'up'
        WHEN own.mobility_ratio < typical_ratio / 2 THEN 'down' END AS direction
FROM ratios own JOIN ratios near USING (province_id)
WHERE abs(near.date - own.date) BETWEEN 1 AND 3
GROUP BY province_id, own.date, own.mobility_ratio
HAVING count(*) >= 4 AND typical_ratio > 0 AND direction IS NOT NULL

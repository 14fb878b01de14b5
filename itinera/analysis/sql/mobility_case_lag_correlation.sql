SELECT province_id, (g.date - r.date)::INT AS lag_days, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT mobility_ratio) > 1 AND count(DISTINCT growth) > 1 THEN corr(mobility_ratio, growth) END
        AS correlation
FROM ratios r JOIN growths g USING (province_id)
WHERE growth IS NOT NULL AND g.date - r.date BETWEEN 0 AND 21
GROUP BY ALL HAVING count(*) >= 7

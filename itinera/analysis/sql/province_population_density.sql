SELECT date_time, province_id,
    sum(n_baseline) FILTER (n_baseline > 0 AND density_baseline > 0)
        / sum(n_baseline::DOUBLE / nullif(density_baseline, 0)) FILTER (n_baseline > 0 AND density_baseline > 0)
        AS density_baseline,
    sum(n_crisis) FILTER (n_crisis > 0 AND density_crisis > 0)
        / sum(n_crisis::DOUBLE / nullif(density_crisis, 0)) FILTER (n_crisis > 0 AND density_crisis > 0)
        AS density_crisis
FROM latest_presence JOIN name_aliases ON alias = polygon_name
GROUP BY date_time, province_id

SELECT province_id, date,
    max(cases) FILTER (indicator = 'positivi') AS positivi,
    max(cases) FILTER (indicator = 'ricoveri') AS ricoveri,
    max(cases) FILTER (indicator = 'terapia_intensiva') AS terapia_intensiva,
    max(cases) FILTER (indicator = 'deceduti') AS deceduti,
    CASE WHEN positivi > 0 THEN ricoveri / positivi END AS admission_ratio
FROM indicators GROUP BY province_id, date

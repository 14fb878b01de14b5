SELECT polygon_name, date_time, n_baseline, n_crisis, delivered_at
FROM presence WHERE polygon_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY polygon_name ORDER BY date_time DESC, delivered_at DESC, file_name DESC, line_no DESC
) = 1

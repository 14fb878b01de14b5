SELECT DISTINCT date_time, start_polygon_id, end_polygon_id, n_baseline, n_crisis FROM movement

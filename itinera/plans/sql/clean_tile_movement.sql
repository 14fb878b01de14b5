SELECT date_time, start_quadkey, end_quadkey, n_crisis, n_baseline FROM tile_movement

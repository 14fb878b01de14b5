SELECT date_time, province_id, n_baseline, n_crisis, density_baseline, density_crisis FROM populations

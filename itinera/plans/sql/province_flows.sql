SELECT date_time, start_id, end_id, n_crisis, n_baseline FROM flows

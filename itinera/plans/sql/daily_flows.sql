SELECT date, start_id, end_id, n_crisis, n_baseline FROM day_flows

SELECT date, start_id, sum(COLUMNS('^n_'))::BIGINT FROM flows GROUP BY ALL

SELECT province_id, date::TIMESTAMP AS date_time, cases FROM day_cases

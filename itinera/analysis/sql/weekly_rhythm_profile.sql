SELECT start_id AS province_id, isodow(date_time)::INT AS weekday, hour(date_time)::INT AS hour_of_day,
    count(*) AS n_slots, avg(n) AS mean_departures, median(n) AS median_departures, max(n) AS max_departures
FROM (SELECT date_time, start_id, sum(n_crisis)::BIGINT AS n FROM flows WHERE start_id <> end_id GROUP BY ALL)
GROUP BY ALL

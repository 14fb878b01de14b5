WITH serial_interval AS (
    SELECT lag::INT AS lag, density / sum(density) OVER () AS weight
    FROM (SELECT lag, pow(lag, 0.87) * exp(-0.28 * lag) AS density FROM range(1, 15) lags(lag))
),
pressures AS (
    SELECT today.province_id, today.date, today.cases AS caused, sum(weight * earlier.cases) / sum(weight) AS pressure
    FROM latest_day_cases today
    JOIN latest_day_cases earlier USING (province_id)
    JOIN serial_interval ON lag = today.date - earlier.date
    WHERE today.cases >= 0 AND earlier.cases >= 0
    GROUP BY ALL HAVING sum(weight) >= 0.8
),
weeks AS (
    SELECT province_id, date, sum(caused) OVER week AS caused, sum(pressure) OVER week AS causes
    FROM latest_day_cases LEFT JOIN pressures USING (province_id, date)
    WINDOW week AS (PARTITION BY province_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT province_id, date,
    CASE WHEN causes >= 4.5 THEN (1 + caused) / (1 + causes) END AS reproduction_number,
    CASE WHEN causes >= 4.5 THEN sqrt(1 + caused) / (1 + causes) END AS std_error
FROM weeks

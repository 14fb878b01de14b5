WITH peaks AS (
    SELECT province_id, max(cases) AS peak_cases, first(date ORDER BY cases DESC, date) AS peak_date
    FROM day_cases GROUP BY province_id HAVING peak_cases > 0
)
SELECT province_id, min(date) FILTER (10 * cases >= peak_cases) AS onset_date, peak_date, peak_cases,
    min(date) FILTER (date > peak_date AND 2 * cases <= peak_cases) AS halved_date, sum(cases)::BIGINT AS total_cases,
    (peak_date - (SELECT min(peak_date) FROM peaks))::INT AS days_behind_first
FROM day_cases JOIN peaks USING (province_id) GROUP BY province_id, peak_date, peak_cases

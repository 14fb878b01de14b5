SELECT 'fbid2id' AS object_name, 'table' AS kind, count(*) AS n_rows, NULL::BIGINT AS total FROM id_aliases
UNION ALL SELECT 'fbname2id', 'table', count(*), NULL FROM name_aliases
UNION ALL SELECT 'issname2id', 'table', count(*), NULL FROM health_aliases
UNION ALL SELECT 'movement_prov', 'table', count(*), sum(n_crisis)::BIGINT FROM flows
UNION ALL SELECT 'population_prov', 'table', count(*), sum(n_crisis)::BIGINT FROM populations
UNION ALL SELECT 'covid_prov', 'table', count(*), sum(cases)::BIGINT FROM day_cases
UNION ALL SELECT 'movement_prov_totalfrom', 'view', count(DISTINCT (date_time, start_id)), sum(n_crisis)::BIGINT
    FROM flows
UNION ALL SELECT 'movement_prov_totalday', 'view', count(*), sum(n_crisis)::BIGINT FROM day_flows
UNION ALL SELECT 'movement_prov_totalday_totalfrom', 'view', count(DISTINCT (date, start_id)), sum(n_crisis)::BIGINT
    FROM flows
UNION ALL SELECT 'movement_daily_probabilities', 'view', count(*), NULL FROM day_flows
UNION ALL SELECT 'movement_weekra_probabilities', 'view', count(*), NULL FROM day_flows
UNION ALL SELECT 'movement_total_probabilities', 'view', count(DISTINCT (start_id, end_id)), NULL FROM flows

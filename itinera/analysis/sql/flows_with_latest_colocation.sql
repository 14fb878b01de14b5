SELECT f.date, start_id, end_id, n_crisis, l.date AS link_date, link_value
FROM day_flows f ASOF LEFT JOIN links l ON province1_id = start_id AND province2_id = end_id AND f.date >= l.date

SELECT l.*, back.link_value AS reverse_link_value
FROM links l
LEFT JOIN links back ON back.date = l.date AND back.province1_id = l.province2_id AND back.province2_id = l.province1_id

WITH named AS (SELECT * FROM aliases WHERE alias <> '')
SELECT 'shared' AS problem, alias_kind, alias, one.province_id
FROM named one JOIN named other USING (alias_kind, alias) WHERE one.province_id <> other.province_id
UNION SELECT 'repeated', alias_kind, alias, province_id FROM named GROUP BY ALL HAVING count(*) > 1
UNION SELECT 'empty', alias_kind, '', province_id FROM lookup_cells
    WHERE cell IS NULL OR list_contains(string_split(cell, '|'), '')
UNION SELECT 'not_listed', alias_kind, alias, province_id FROM named
    WHERE alias_kind = 'health' AND alias NOT IN (SELECT province FROM allowed)
UNION SELECT 'no_province', 'health', province, '' FROM allowed ANTI JOIN health_aliases ON alias = province

SELECT alias_kind, alias, province_id FROM aliases

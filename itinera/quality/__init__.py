"""Data quality audits of delivered files, raw rows and the lookup table: what a load would skip, drop or duplicate."""

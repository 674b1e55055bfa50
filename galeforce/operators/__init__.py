"""DataFrame operators: dimension shaping, lookups, as-of joins, series checks and reports."""

"""Column expressions: time parsing and clocks, alert rules, statistics."""

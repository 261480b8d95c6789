"""Column expressions used by the tables and reports: typing rules, time and report arithmetic."""

"""DataFrame operators: ingestion, quality metrics, rules, checks and history."""

"""DataFrame operators: bars, sessions, indicators, snapshots, charts and enrichment."""

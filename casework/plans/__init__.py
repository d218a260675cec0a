"""Multi-step plans: curation, merges, suites of analyses and the daily refresh."""

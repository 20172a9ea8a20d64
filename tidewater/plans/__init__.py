"""Layer models: bronze, staging, silver, gold, KPI marts and history jobs."""

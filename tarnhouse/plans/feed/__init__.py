"""Event feed pipelines, from raw JSON and CSV lines to conformed events and KPIs."""

"""Batch jobs and data marts, organized by domain: the CSV lake, flights, the event feed and claim documents."""

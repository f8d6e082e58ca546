"""Claim letter pipelines: file staging, text extraction and claim reporting."""

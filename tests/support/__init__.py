"""Test data builders and helpers for comparing results and query plans."""

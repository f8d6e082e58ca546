"""Readers and writers: the CSV dialect, file stages and external tables."""

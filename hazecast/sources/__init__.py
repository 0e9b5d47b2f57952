"""Readers and writers: input tables, JSON responses, CSV files, stored tables and the model registry."""

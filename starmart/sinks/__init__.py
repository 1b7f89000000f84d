"""Sinks for files, HTML pages, upserted tables and external databases."""

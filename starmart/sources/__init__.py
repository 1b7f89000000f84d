"""Readers for raw data: department export tables and files in six formats."""

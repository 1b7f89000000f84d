"""Business reports built on the star schema.

Each report takes a data directory containing either a built warehouse, which is read directly, or
raw exports, which are cleaned on the fly.
"""

"""Data quality reports for every layer, from the raw exports to the star schema."""

"""Identity resolution for user accounts."""

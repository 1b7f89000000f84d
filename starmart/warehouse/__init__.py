"""Star schema table definitions and the jobs that build, load and maintain them."""

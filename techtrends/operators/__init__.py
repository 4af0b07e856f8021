"""Generic relational building blocks used by the jobs."""

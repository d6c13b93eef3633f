"""Study table definitions and the jobs that build and update them."""

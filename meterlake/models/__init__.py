"""Statistical models fitted on the cleaned trips."""

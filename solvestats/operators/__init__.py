"""DataFrame -> DataFrame jobs: extraction, cleaning, metrics and reports."""

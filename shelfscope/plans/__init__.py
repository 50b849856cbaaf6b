"""The jobs: catalog reports, ingest planning, quality checks, analyses and models."""

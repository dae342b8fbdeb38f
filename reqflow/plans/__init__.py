"""Multi-step jobs: ingestion, fulfilment and the daily cycle."""

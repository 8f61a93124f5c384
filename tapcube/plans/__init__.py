"""The fare-card jobs: staging load, daily run, reprocessing and backfill."""

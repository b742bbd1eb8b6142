"""End-to-end jobs: build the limits, publish dated reports, compare runs, ingest trackers."""

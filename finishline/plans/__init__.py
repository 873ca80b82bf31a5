"""Multi-step jobs that write new table snapshots: catalogue build and result ingest."""

"""Long-running ingest jobs and helpers to run them to a bounded end."""

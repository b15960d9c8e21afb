"""Multi-step jobs: monthly loads, backfills, incremental reports."""

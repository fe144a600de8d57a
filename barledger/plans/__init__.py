"""Composite jobs: incremental report runs, backfills and store maintenance."""

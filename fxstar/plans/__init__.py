"""Composite jobs: daily runs, replays, backfills and the table-level entry points."""

"""Readers and writers: stored tables, payloads, id-list pages, CSV snapshots, keyed tables."""

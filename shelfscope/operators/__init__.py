"""Reusable DataFrame operators used by the jobs in ``shelfscope.plans``."""

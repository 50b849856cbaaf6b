"""Runnable jobs: each function takes (spark, root) - the folder holding the stored tables -
and returns the job's result as a DataFrame. They read the tables and call ``plans``."""

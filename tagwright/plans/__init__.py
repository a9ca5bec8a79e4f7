"""Whole jobs: the daily refresh, multi-segment and multi-date runs, reports."""

"""Readers and writers at the edges of the jobs: tables, sheets and record snapshots."""

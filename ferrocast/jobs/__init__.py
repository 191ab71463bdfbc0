"""Batch jobs that load, build, merge, refresh and export the warehouse tables."""

"""Continuous jobs: the topic ingest and the stateful streams behind the dashboard."""

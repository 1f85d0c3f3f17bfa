"""Restartable incremental refresh of the monthly tables with Structured Streaming."""

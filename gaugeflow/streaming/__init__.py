"""Structured Streaming ingest, rolling store and snapshot republishing."""

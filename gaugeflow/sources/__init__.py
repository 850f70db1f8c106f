"""Payloads, files, stored tables and the remote gauge service."""

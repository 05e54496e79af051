"""Ingest API responses as Raw pages and parse them into typed quotes."""

"""Readers: raw tables, landed files, catalogs, JSON payloads and web pages."""

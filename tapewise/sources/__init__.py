"""Readers with declared schemas, vendor bar ingestion and provider payload parsing."""

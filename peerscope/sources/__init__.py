"""Readers, ingest jobs and sinks: from raw deliveries to current tables."""

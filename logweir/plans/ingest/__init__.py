"""Feed ingestion and export: capture, typed tables, quarantine, publishing and health checks."""

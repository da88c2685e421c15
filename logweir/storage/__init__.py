"""Storage for results and intermediate tables, with idempotent writes."""

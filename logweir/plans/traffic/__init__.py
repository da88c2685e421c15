"""Operational traffic metrics: volume, errors, response sizes and referring hosts."""

"""Session-level site navigation analysis."""

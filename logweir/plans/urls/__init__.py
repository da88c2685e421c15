"""URL request counts and rankings over time from an access log."""

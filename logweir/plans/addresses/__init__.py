"""Per-IP analytics: sessions, clickstreams, request bursts, linked accounts and crawlers."""

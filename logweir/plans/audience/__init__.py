"""Audience analytics: unique devices, reach, retention, dwell times and forecasts."""

"""Building blocks for the streaming jobs: sources, windows, sinks and replays."""

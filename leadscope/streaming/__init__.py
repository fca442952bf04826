"""Structured Streaming jobs: broadcast leads and daily delivery counts kept
current as new rows arrive, restartable from their checkpoints."""

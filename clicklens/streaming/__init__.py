"""Streaming jobs: the click log read as it arrives, merged into keyed tables."""

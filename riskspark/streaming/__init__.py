"""Structured Streaming jobs: WOE encoding, outcome labels and request scoring."""

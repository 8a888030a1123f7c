"""Structured Streaming jobs: listing pricing and outcome grading."""

"""Structured Streaming jobs whose results do not depend on arrival order or restarts."""

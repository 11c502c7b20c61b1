"""Structured Streaming jobs.

No job uses an event-time watermark, so pulls and responses are never dropped as late data.
Results do not depend on micro-batch boundaries or restarts.
"""

"""Structured Streaming jobs over file sources.

Shift records can arrive days or weeks late and must still be counted, so no job here uses a
watermark. Results do not depend on micro-batch boundaries, input order, or restarts.
"""

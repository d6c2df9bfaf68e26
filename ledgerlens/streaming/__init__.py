"""Structured Streaming jobs that incrementally update stored results as transfers arrive.

Transfers can arrive weeks late and must not be dropped, so no job uses a watermark. Each job can be
stopped at any point and restarted on the same directory without losing or duplicating rows.
"""

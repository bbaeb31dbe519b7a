"""Streaming jobs that incrementally maintain stored tables.

Rows can arrive days late and must not be lost, so these jobs never drop data based on a watermark. Each job
produces the same final table regardless of input order, batch boundaries or restarts.
"""

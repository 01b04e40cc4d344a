"""Materialized views maintained incrementally with Structured Streaming.

Late data is never dropped, so there are no watermarks. Per-order state is stored in keyed tables
instead of executor memory, and each micro-batch writes only its changes.
"""

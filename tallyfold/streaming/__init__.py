"""Modelled tables maintained incrementally with Structured Streaming.

No stream uses a watermark, so late-arriving rows are never dropped. Results are independent of
micro-batch boundaries and arrival order.
"""

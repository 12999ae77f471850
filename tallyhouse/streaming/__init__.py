"""Streaming jobs that process new files as they land in a feed's folder.

State is kept in Spark's state store or in the target table itself. There is no watermark, because
corrections must be applied however late they arrive. Every micro-batch is idempotent, because
Spark may replay it.
"""

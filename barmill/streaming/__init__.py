"""Structured Streaming jobs that update tables incrementally without dropping late data.

Without a watermark, Spark's state store never evicts a key. It is therefore used only for sector
totals, whose cardinality does not grow with the market. The other jobs merge each micro-batch into
their stored tables, and those that need individual bars read back only the days the batch affects.
"""

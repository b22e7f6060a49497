"""Tables updated incrementally by Structured Streaming as files arrive.

Late data is always accepted, so there are no watermarks. Aggregations with one row of state per SKU use
Spark's state store. Those whose state would grow every day are merged into their target table instead.
"""

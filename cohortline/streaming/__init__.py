"""Structured Streaming jobs that keep stored tables up to date as records arrive.

Records can arrive years late and must not be dropped, so a watermark could never evict state. The
streams therefore keep no state on the executors. Each micro-batch is aggregated and upserted into
a stored table using an order-independent, idempotent merge, which also makes it safe to replay a
batch after a restart.
"""

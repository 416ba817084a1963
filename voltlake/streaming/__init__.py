"""Structured Streaming jobs over the live packet feed.

Each job reads packets with ``readStream``, reuses the batch operators per
micro-batch, writes idempotently by batch id and restarts from its
checkpoint; run to completion they give the same result as the batch jobs.
"""

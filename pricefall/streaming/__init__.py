"""Structured Streaming jobs on the order feed and the ledger.

Results are independent of batch boundaries, arrival order and restarts. Late data is never dropped, so the jobs
use no watermark: history is tracked in the state store and running aggregates, and every write is idempotent.
"""

"""Live jobs built on Structured Streaming.

Results are independent of micro-batch boundaries and restarts: timestamps come from the
payloads rather than the wall clock, and a retried micro-batch writes the same rows.
"""

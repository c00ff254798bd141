"""Tables maintained incrementally with Structured Streaming.

No job uses a watermark, because late records are always accepted. Results are independent of
arrival order, micro-batch boundaries and restarts, and match the batch results for the same input.
"""

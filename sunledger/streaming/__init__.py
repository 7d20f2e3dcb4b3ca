"""Structured Streaming jobs that incrementally update stored tables.

Readings can arrive days or weeks late and must still be counted, so no job sets a watermark. State that
is no larger than the result is kept in Spark's state store. Where state would grow with every reading,
the job's output table serves as the state, and each micro-batch reads only the partitions it affects.

All batch writes are idempotent, so a job can restart without losing or duplicating input. Checkpoints are
stored in the warehouse next to the job's tables; keep or delete the two together.
"""

"""Incremental forms of the intake jobs as Structured Streaming queries.

Both keep their progress in a checkpoint and write each micro-batch to a
folder named after its batch id, overwriting it on replay, so a restart after
a failure neither loses nor repeats output."""

"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress and state in a checkpoint folder and writes each
micro-batch's output into its own ``batch_id=N`` folder, overwriting it when a
batch is replayed after a failure, so a restart never double counts.  Readers
take the latest version of each key across batches.
"""

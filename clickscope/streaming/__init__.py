"""Structured Streaming jobs.

Micro-batch jobs write every batch into its own ``batch_id=N`` partition,
replacing it if the batch is replayed after a restart, so output is exactly
once with the checkpoint. State that must survive between batches (the
newest event time seen, open window counts) is a small table versioned by
batch id under the query's checkpoint folder.
"""

"""Streaming jobs that incrementally update tables from a stream of samples.

Samples can arrive days late and must still be counted, so no watermark can close a window, and Spark's state store
would grow without bound. Most jobs therefore keep their state in their output tables: each micro-batch is
aggregated independently and merged into the affected partitions. The channel status is a stateful aggregation,
since its state is bounded by the fleet size, and ``closed_windows`` uses a watermark at the cost of dropping late
samples.

Each micro-batch commits all its writes atomically under the store's lock, which serializes the jobs that share a
store. Spark replays the last micro-batch after a crash. The store tracks completed batches by job name and batch
ID, so replays are idempotent.
"""

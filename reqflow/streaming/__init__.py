"""Incremental jobs on Structured Streaming.

Each stream feeds micro-batches to ``foreachBatch``, which runs the batch
job and commits all of a batch's outputs to the store under a key made of
the stream's name, its checkpoint and the batch id.  A batch replayed after
a restart finds its key committed and adds nothing; documents already
ingested under another key (another checkpoint) are removed by an anti join
on their id.  ``trigger(availableNow=True)``
drains what has landed and stops.
"""

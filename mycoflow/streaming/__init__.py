"""Structured Streaming jobs that apply request logs as they arrive.

Each stream drops request ids it has already seen (state kept in the checkpoint), then
hands every micro-batch to ``foreachBatch``, where the batch operators of
``mycoflow.operators`` do the work as ordinary distributed Spark jobs. Every output is
written under its epoch number and a re-run epoch overwrites its own folder, so a
restart neither repeats nor skips a request. State carried between micro-batches (applied
commands, inserted users) is itself such an epoch-keyed table.
"""

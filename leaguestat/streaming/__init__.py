"""Structured Streaming versions of the league jobs.

Each job reads arriving Parquet files as a stream and handles every
micro-batch in ``foreachBatch``.  Everything a batch writes goes to
folders named by its batch id and replaces them on a replay, and the
stream's progress is checkpointed, so a restart neither loses nor repeats
a batch.  The final results equal the batch jobs over all the input.
"""

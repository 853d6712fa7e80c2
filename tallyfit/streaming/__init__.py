"""Structured Streaming jobs that keep a result current while rows arrive.

Every job reads a folder of Parquet files as a stream, in micro-batches of a
bounded size, records its progress (offsets and any aggregation
state) in a checkpoint folder, and writes each micro-batch's output into a
folder named after the batch id. A batch that is replayed after a failure
rewrites exactly its own folder, so after a stop and restart no row is lost
or counted twice. Readers resolve the current table from those folders, and a
compaction call snapshots it so that later reads skip the older folders.
"""

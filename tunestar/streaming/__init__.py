"""Structured Streaming versions of the ingest and of the time-window reports.

Pattern shared by the jobs:

* the source is a folder that receives files (event Parquet files or raw JSON
  log files); progress is kept in the query's checkpoint;
* per-key state (windows, users, events) lives in Spark's state store, saved
  with the checkpoint, and the query runs in update mode;
* ``foreachBatch`` writes each micro-batch's updated rows to a folder named
  after the batch id, overwriting it: a batch replayed after a failure
  rewrites the same folder, so nothing is added twice;
* the result table is read as the latest row per key over all batch folders
  (merge on read), which never depends on how rows were split into batches.

Event time is ``timestamp_millis(ts)`` (an instant); windows are aligned to
the epoch, so they are whole UTC minutes and hours, and window starts are
reported as UTC wall-clock TIMESTAMP_NTZ.
"""

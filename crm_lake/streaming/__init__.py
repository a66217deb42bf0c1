"""Structured Streaming jobs.

Each job reads new Parquet files from a table in `data_dir`, incrementally updates a lake table, stops
once all available input is processed, and returns that table. Rerunning with the same `lake_dir`
resumes from the checkpoint. If `every` is set to a trigger interval, such as "1 minute", the job runs
until stopped. If the source is a lake table, only committed rows are read. When that table is purged,
expired or fully compacted, the stream starts from a new checkpoint and rebuilds its output.

Rows can arrive out of order and arbitrarily late, and must never be dropped. The jobs therefore set no
event-time watermark, and keep their state in RocksDB rather than on the heap.
"""

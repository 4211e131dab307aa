"""Structured Streaming jobs that incrementally update tables as log data arrives.

Each job processes the available data in several micro-batches and then stops. Rerunning it with the
same output folder resumes from its checkpoint. Rows can arrive days late and must still be counted,
so no job sets a watermark. State that is no larger than the result is kept in Spark's state store.
State that would be as large as the log is kept in Parquet tables, from which each batch reads only
the affected days.
"""

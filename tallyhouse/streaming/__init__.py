"""Streaming jobs that update tables as files arrive and resume from their checkpoints.

Late rows are never dropped, so there are no watermarks. Jobs whose state is as small as their
result use Spark's state store. Jobs that need the full record history keep it in Parquet tables
instead, where it uses no executor memory and only the required range is read.
"""

"""Structured Streaming jobs over the event logs.

Streams read a folder (or a single table) of Parquet with a fixed schema and go
on from their checkpoint.  Their results equal the batch jobs over all rows seen
so far, whatever the order in which the rows arrived.
"""

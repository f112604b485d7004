"""Structured Streaming jobs that incrementally update tables as files land.

Rows may arrive out of order, duplicated or days late, so a state store could never evict anything. The jobs
keep their state in partitioned tables instead, and each micro-batch reads only the partitions it affects.
Batches are idempotent, so a restart neither loses nor duplicates rows.
"""

"""Spark jobs that load and reconcile the master data of a money-transfer service.

Countries, banks, bank branches and payers arrive as country sheets and as
landed provider responses; the jobs normalise names, find the rows not yet
stored, give new parents ids, build JSON metadata documents and append both to
append-only Parquet tables. Reports check the stored data for gaps and repeats.
"""

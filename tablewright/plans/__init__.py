"""End-to-end jobs and ready-made queries, one package per data set.

A job takes a session, its inputs and an output folder, and returns an :class:`~tablewright.plans.outcome.Outcome`.
A query takes a session and a folder of Parquet tables and returns a DataFrame; whatever it has to write goes to a
fresh folder on shared storage. Each package's ``sql`` module states the queries with a fixed result once more in
DuckDB's SQL, and the tests hold the two against each other.
"""

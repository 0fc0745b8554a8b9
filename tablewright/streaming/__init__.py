"""Streaming jobs that incrementally update a table as files arrive.

Each job takes a streaming DataFrame or a landing directory, and an output directory for its table and checkpoint.
It processes all available data and exits; a restart with the same output directory resumes from the checkpoint.
Running aggregates are stored in the tables, so executors are stateless and late records are never dropped.
"""

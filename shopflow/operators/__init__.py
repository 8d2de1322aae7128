"""DataFrame-to-DataFrame operators of the shop's jobs.

Each function takes and returns DataFrames and works the same on a batch
table and inside a streaming micro-batch.
"""

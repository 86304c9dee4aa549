"""Structured Streaming versions of the batch loads.

The `start_` functions take a warehouse and an input stream and return the running query.
Functions that take `(spark, location)` replay a stored table through the same job in a trial
warehouse and return the final state.
"""

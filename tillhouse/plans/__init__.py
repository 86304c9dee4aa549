"""ETL jobs that load point-of-sale exports into the normalised layer, star schema and mart.

Functions that take a `Warehouse` modify it in a single commit. The `stage_` functions are their
steps and run inside a `Transaction`, so several can share a commit. Functions that take
`(spark, location)` run a load on a trial warehouse and return its result without modifying the
data at that location.
"""

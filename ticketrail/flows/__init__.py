"""Flows that apply the transformations in `plans` to warehouse tables.

A flow exposes the tables of one subject area as lazily built properties. Tables read by several downstream steps
are materialized in the shared checkpoint directory, so a job computes only the tables it needs, and only once.
If `Settings.inputs` points to the output of an earlier job, that table is read instead of recomputed.
"""

"""The jobs: functions of a session and a warehouse folder that return a DataFrame.

All take `settings`, which choose the stores and hold the shared thresholds. Jobs that write tables, reports or models
also take an `output_dir`. Where plain SQL can state a job's result, `sql/` holds that statement for DuckDB.
"""

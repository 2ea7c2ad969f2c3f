"""Ready-made queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame; nothing runs until the
caller acts on it. See ``gaugeflow.plans.tables`` for the list.
"""

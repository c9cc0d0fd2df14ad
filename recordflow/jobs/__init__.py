"""Runnable jobs. Each is a function of ``(spark, folder)`` that reads the stored
tables in ``folder`` and returns its result as a DataFrame.

Jobs that write files use a fresh folder inside the shared checkpoint folder (see
``recordflow.workspace``); the export, user snapshot, Parquet-writing and stream
jobs also accept an output folder, so a run can resume or be checked against an
existing one. The library functions they call always take explicit paths.
"""

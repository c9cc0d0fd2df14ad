"""Run one job and write its result as Parquet.

Usage::

    spark-submit --py-files recordflow.zip recordflow/cli.py documents.latest_doc_versions \\
        s3://bucket/tables s3://bucket/results/latest

The job is named ``<module>.<function>`` within ``recordflow.jobs`` (for example
``users.young_ages_summary``); it reads the stored tables in the given folder. The
result is written to the output path, which must not exist yet. This module is an
application: it starts the session and stops it when the job is done.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from recordflow.sources.parquet import write_parquet

JOB_MODULES = ("users", "values", "pairs", "exports", "documents", "accounts", "streams")


def find_job(name: str):
    """The job function for ``<module>.<function>``; raises ``ValueError`` for an unknown name."""
    module_name, _, function_name = name.partition(".")
    if module_name not in JOB_MODULES or not function_name:
        raise ValueError(f"unknown job {name!r}; name it as <module>.<function>, module one of {', '.join(JOB_MODULES)}")
    module = importlib.import_module(f"recordflow.jobs.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or function_name.startswith("_") or not callable(job):
        raise ValueError(f"unknown job {name!r}")
    return job


def list_jobs() -> list[tuple[str, str]]:
    """``(name, first line of its docstring)`` for every job, in module order."""
    found = []
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"recordflow.jobs.{module_name}")
        for name, value in vars(module).items():
            if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == module.__name__:
                params = list(inspect.signature(value).parameters)
                if params[:2] == ["spark", "folder"]:
                    summary = (value.__doc__ or "").strip().splitlines()
                    found.append((f"{module_name}.{name}", summary[0] if summary else ""))
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a recordflow job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="<module>.<function>, e.g. documents.latest_doc_versions")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="Parquet path for the result; must not exist")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, summary in list_jobs():
            print(f"{name:40s} {summary}")
        return
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"recordflow {args.job}").getOrCreate()
    try:
        write_parquet(job(spark, args.folder), args.output)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

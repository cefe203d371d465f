"""Run one job from the command line, e.g. under ``spark-submit``.

    zip -r vitrina.zip vitrina
    spark-submit --py-files vitrina.zip vitrina/__main__.py price_by_section /data/shop --output /data/out/pbs
    python -m vitrina --list

The job reads the stored tables of ``data_dir``; its result is written as Parquet to ``--output`` or
shown with ``--show``. Jobs that store a batch name it after the start of the run, unless ``--batch-id``
is given: give the id of an earlier run to replace its rows. Datasets the job itself writes go below ``spark.checkpoint.dir`` (or
``spark.vitrina.output.dir``), as for any other use of the library.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

BATCH_ID_FORMAT = "%Y%m%dT%H%M%SZ"
JOB_MODULES = [
    "vitrina.plans.discovery", "vitrina.plans.ingest", "vitrina.plans.silver", "vitrina.plans.gold",
    "vitrina.plans.profile", "vitrina.plans.catalog", "vitrina.plans.reviews", "vitrina.plans.monitoring",
    "vitrina.plans.upsert", "vitrina.plans.models", "vitrina.plans.history", "vitrina.plans.fields",
    "vitrina.plans.capture_run", "vitrina.plans.payload_files", "vitrina.plans.gold_products",
    "vitrina.plans.coverage", "vitrina.plans.review_stars", "vitrina.streaming.captures",
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``<name>_job(spark, data_dir)`` of the library, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr, fn in vars(module).items():
            if attr.endswith("_job") and callable(fn) and fn.__module__ == module_name:
                found[attr[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    started = datetime.now(timezone.utc)
    parser = argparse.ArgumentParser(prog="vitrina", description="Run one vitrina job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this path (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--batch-id", help="id of the batch that an ingest job stores (default: the start time)")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"give a job name ({len(registry)} known, see --list) and a data folder")

    spark = SparkSession.builder.appName(f"vitrina-{args.job}").getOrCreate()
    job, options = registry[args.job], {}
    if "batch_id" in inspect.signature(job).parameters:
        options["batch_id"] = args.batch_id or f"{started:{BATCH_ID_FORMAT}}"
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())

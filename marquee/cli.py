"""Run one job over a folder of input tables and write its result.

    python -m marquee.cli JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--set NAME=VALUE ...]

``--set`` passes a parameter of the job, such as ``--set k=20``; values are read as JSON where they are JSON,
as text otherwise. The session comes from ``spark-submit`` or the environment; on a cluster set
``spark.checkpoint.dir`` to a folder every executor can reach, since staged
tables and stream checkpoints live there.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import approx, audience, evaluation, ingest, insights, model, raw, reports
from marquee.sources.results import FORMATS, write_result
from marquee.streaming import jobs as streaming

# Small report tables written as one file; every other job writes part files.
REPORTS = {"leaderboard", "final_report", "rating_model_end_to_end", "model_from_raw_files", "stepwise_scores", "tune_lambda", "best_lambda"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job by name, from the modules that define them."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (reports, model, ingest, raw, insights, evaluation, audience, approx, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE as a name and a value."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--set", action="append", default=[], type=parameter, metavar="NAME=VALUE", dest="parameters")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    known = list(inspect.signature(job).parameters)[2:]
    for name, _ in args.parameters:
        if name not in known:
            parser.error(f"{args.job} has no parameter {name!r}; it has {', '.join(known) or 'none'}")
    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    write_result(job(spark, args.tables_dir, **dict(args.parameters)), args.output, args.format, single_file=args.job in REPORTS)


if __name__ == "__main__":
    main()

"""Run a job from the command line and save its result.

    python -m tagweave build_profile /data/tables /data/out/profile --param as_of=2024-07-01

The Spark master and resources come from the usual places (``spark-defaults.conf``
or ``PYSPARK_SUBMIT_ARGS``).  The result is written as Parquet to the output
folder; jobs that save or export on their own (profiles, document indexes) do
so under the session's ``spark.checkpoint.dir`` unless given a path parameter.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import (audience_jobs, catalog_jobs, cluster_jobs, feed_jobs, journey_jobs, label_jobs, nightly_jobs,
                    operator_jobs, person_jobs, prediction_jobs, profile_jobs, store_jobs, stream_jobs, tag_jobs)
from .session import build_session
from .sources.stores import save_table

MODULES = (tag_jobs, profile_jobs, catalog_jobs, store_jobs, feed_jobs, cluster_jobs,
           stream_jobs, operator_jobs, audience_jobs, nightly_jobs, journey_jobs, label_jobs, person_jobs,
           prediction_jobs)


def available_jobs() -> dict:
    """Public functions of the job modules taking ``(spark, base_dir, ...)``."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def _typed(fn, params: dict[str, str]) -> dict:
    """Parameters converted to the type of each parameter's default value."""
    signature = inspect.signature(fn).parameters
    out = {}
    for key, text in params.items():
        if key not in signature:
            raise SystemExit(f"unknown parameter {key!r}; known: {', '.join(list(signature)[2:])}")
        default = signature[key].default
        if isinstance(default, bool):
            out[key] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[key] = type(default)(text)
        elif isinstance(default, tuple):
            out[key] = tuple(type(default[0])(v) if default else v for v in text.split(","))
        else:
            out[key] = text
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tagweave", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding <table>.parquet for every table")
    parser.add_argument("output", help="folder the job's result is written to")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="job parameter, e.g. as_of=2024-07-01 or since=20240615")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app_name=f"tagweave-{args.job}")
    job = jobs[args.job]
    result = job(spark, args.tables, **_typed(job, params))
    save_table(result, args.output, inputs=[args.tables])


if __name__ == "__main__":
    main()

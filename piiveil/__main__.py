"""Run one job from the command line.

    python -m piiveil JOB ROOT [--out FOLDER] [--show N] [--master URL]

ROOT holds one ``<table>.parquet`` per table. The result is written as
Parquet to ``--out`` (a folder that must not exist yet) or its first rows are
shown. ``python -m piiveil --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from piiveil.jobs import classifier, discovery, erasure, masking, quality
from piiveil.session import build_session
from piiveil.streaming import jobs as streams

_MODULES = (discovery, quality, masking, erasure, classifier, streams)


def available_jobs() -> dict:
    """Job name to function, for every public ``(spark, root)`` job."""
    out = {}
    for m in _MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if [q.name for q in params[:2]] == ["spark", "root"] and \
                    all(q.default is not inspect.Parameter.empty for q in params[2:]) and \
                    str(sig.return_annotation) == "DataFrame":
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    p = argparse.ArgumentParser(prog="python -m piiveil", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(jobs)))
        return 0
    if a.job not in jobs or not a.root:
        p.error(f"unknown job {a.job!r} or missing ROOT; see --list")
    spark = build_session(a.master)
    result = jobs[a.job](spark, a.root)
    if a.out:
        result.write.mode("errorifexists").parquet(a.out)
    else:
        result.show(a.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())

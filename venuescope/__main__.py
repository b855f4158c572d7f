"""Run one job from the command line.

    python -m venuescope <job> <folder with raw tables> [--show N] [--out PATH] [--master URL]

Prints the first N rows (default 20), or writes the result as Parquet to
--out. `python -m venuescope --list` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from venuescope import jobs

    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="venuescope", description="Run a venuescope job.")
    p.add_argument("job", nargs="?")
    p.add_argument("base_dir", nargs="?")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--out")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(job_names()))
        return 0
    if a.job not in job_names() or not a.base_dir:
        p.error("give a job name from --list and the folder holding the raw tables")
    from venuescope import jobs
    from venuescope.session import build_session

    spark = build_session(a.master)
    df = getattr(jobs, a.job)(spark, a.base_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

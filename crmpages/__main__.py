"""Run one job from the command line.

    python -m crmpages <job> <tables folder> [--show N] [--out FOLDER]

``--out`` writes the result as Parquet into a new folder (it must not exist);
otherwise the first rows are printed.  ``python -m crmpages --list`` lists the
jobs.
"""

from __future__ import annotations

import argparse
import inspect

from crmpages import jobs
from crmpages.session import local_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m crmpages")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job name (see --list) and the folder holding the tables")
    spark = local_session()
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()

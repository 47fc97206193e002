"""Run one job over a folder of tables and save or show its result.

    python -m sparkwright.catalog JOB --root TABLES [--output OUT] [--master URL]
    python -m sparkwright.catalog --list

Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil

import sparkwright.catalog as catalog


def jobs() -> dict:
    """Every catalogued job: a function of (spark, root) named after the job."""
    out = {}
    for info in pkgutil.iter_modules(catalog.__path__):
        if info.name.startswith("_"):
            continue
        mod = importlib.import_module(f"{catalog.__name__}.{info.name}")
        for name, fn in vars(mod).items():
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and fn.__module__ == mod.__name__
                    and code is not None and code.co_argcount == 2
                    and code.co_varnames[:2] == ("spark", "root")):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a sparkwright job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if not args.root:
        parser.error("--root is required")
    from sparkwright.session import build_session
    spark = build_session(args.master, f"sparkwright-{args.job}")
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: run one ledger job over a folder of tables.

    python -m ledgerlake account_month_totals --tables /data/ledger --out /data/out/totals
    python -m ledgerlake month_summary --tables /data/ledger --param month=2024-01
    python -m ledgerlake --list

Without ``--out`` the first rows are printed. The default job is
``account_month_totals``: what each account earned, spent and saved in every
month in which it has entries.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from ledgerlake.plans import changes, imports, insights, quality, reporting, statements
from ledgerlake.session import build_session

JOB_MODULES = (reporting, statements, changes, imports, quality, insights)


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and "tables_dir" in inspect.signature(fn).parameters):
                found[name] = fn
    return found


def parse_params(fn, pairs: list[str]) -> dict:
    """``name=value`` pairs converted to the type of each parameter's
    default (date, datetime, bool, int, tuple of comma-separated text)."""
    defaults = {n: p.default for n, p in inspect.signature(fn).parameters.items()}
    params = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        if name not in defaults or name in ("spark", "tables_dir"):
            raise SystemExit(f"unknown parameter {name!r}")
        default = defaults[name]
        if isinstance(default, bool):
            value = text.lower() in ("1", "true", "yes")
        elif isinstance(default, dt.datetime):
            value = dt.datetime.fromisoformat(text)
        elif isinstance(default, dt.date):
            value = dt.date.fromisoformat(text)
        elif isinstance(default, int):
            value = int(text)
        elif isinstance(default, tuple):
            value = tuple(part for part in text.split(",") if part)
        else:
            value = text
        params[name] = value
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", default="account_month_totals")
    parser.add_argument("--tables", help="folder holding the ledger tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. month=2024-01 (repeatable)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables:
        parser.error("name a known job (see --list) and --tables")
    job = available[args.job]
    params = parse_params(job, args.param)
    spark = build_session(args.master)
    result = job(spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()

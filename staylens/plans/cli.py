"""Command line: run one job on a data folder and write or show its result.

    python -m staylens <job> --data DIR [--out PATH] [job options]

Job options come from the job's keyword parameters, for example
``python -m staylens alternative_listings --data DIR --out OUT --listing-id 7
--date 2024-01-15 --pct-higher 20 --km 3 --k 10``. Reports are written the
way each report is consumed: small per-city reports as one CSV file with a
header, map points as CSV in parallel part files, keyword and recommendation
lists as one tab-separated file, the
neighbourhood amenity roll-up as text lines (never overwriting), map tiles as
Parquet with a folder per zoom level, the
quarantine split as two Parquet tables; the rest as Parquet or, without
``--out``, shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from staylens.plans import keywords, market, neighbourhoods, people, quality, recommend, scrapes
from staylens.session import build_session
from staylens.sources import write_delimited, write_pairs_text, write_table
from staylens.streaming import jobs as streaming

JOB_MODULES = [market, people, neighbourhoods, keywords, recommend, quality, scrapes, streaming]

# How each job's result leaves the program when --out is given.
CSV_ONE_FILE = {
    "city_avg_price", "city_room_type_avg_price", "city_avg_reviews_per_month",
    "city_nights_per_year", "city_spend_per_year", "top_guests_by_city",
}
TSV_ONE_FILE = {"listing_keywords", "listing_keywords_keep_empty", "neighbourhood_keywords",
                "alternative_listings"}
SHOWN = {"top_hosts_by_income", "top_spending_guest", "neighbourhood_label_agreement",
         "membership_assignment_agreement", "avg_listings_per_host", "multi_listing_hosts",
         "distinct_host_count", "city_list", "column_distinct_counts"}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public job of ``(spark, data_dir, ...)`` by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in (
                    DataFrame, "DataFrame"):
                found[name] = fn
    return found


def show_rows(df: DataFrame) -> None:
    """Print every row, tab-separated under a header, fetching one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def _number(text: str) -> int | float:
    return float(text) if "." in text else int(text)


def _parser(all_jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m staylens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, fn in sorted(all_jobs.items()):
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().splitlines()[0])
        p.add_argument("--data", required=True, help="folder holding the rental tables")
        p.add_argument("--out", help="output path; without it the result is shown")
        p.add_argument("--master", help="Spark master, e.g. local[8]")
        for param in list(inspect.signature(fn).parameters.values())[2:]:
            kind = type(param.default) if param.default is not inspect.Parameter.empty else str
            p.add_argument("--" + param.name.replace("_", "-"), dest=param.name,
                           type=_number if kind in (int, float) else str, default=param.default)
    return parser


def run(argv: list[str] | None = None) -> None:
    all_jobs = jobs()
    args = _parser(all_jobs).parse_args(argv)
    fn = all_jobs[args.job]
    spark = build_session(f"staylens-{args.job}", args.master)
    params = {p: getattr(args, p) for p in list(inspect.signature(fn).parameters)[2:]}
    if args.job == "invalid_listings" and args.out:
        quality.write_clean_and_quarantine(spark, args.data, f"{args.out}/clean",
                                           f"{args.out}/quarantine")
        return
    df = fn(spark, args.data, **params)
    if not args.out:
        show_rows(df)
        return
    if args.job in CSV_ONE_FILE:
        write_delimited(df, args.out, sep=",", single_file=True)
    elif args.job == "map_points_export":
        write_delimited(df, args.out, sep=",")
    elif args.job in TSV_ONE_FILE:
        write_delimited(df, args.out, sep="\t", single_file=True)
    elif args.job == "neighbourhood_amenities_export":
        write_pairs_text(df, args.out, "neighbourhood", "amenities")
    elif args.job == "listing_map_tiles":
        write_table(df, args.out, partition_by=["zoom"])
    else:
        write_table(df, args.out)
        if args.job in SHOWN:
            show_rows(spark.read.parquet(args.out))


def main() -> None:
    """Console entry point."""
    run(sys.argv[1:])


if __name__ == "__main__":
    main()

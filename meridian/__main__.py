"""Command line for the file-based jobs: ``python -m meridian JOB ...``."""

from __future__ import annotations

import argparse
import sys

from meridian.plans import ingest, logs, movies, sales, text, visits
from meridian.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="meridian")
    p.add_argument("--master", default=None, help="Spark master; defaults to the cluster's setting")
    sub = p.add_subparsers(dest="job", required=True)

    wc = sub.add_parser("word-count", help="word TAB count lines of text files")
    wc.add_argument("input", nargs="+")
    wc.add_argument("output")
    wc.add_argument("--raw", action="store_true", help="count tokens unchanged instead of normalised words")

    tw = sub.add_parser("top-words", help="the k most frequent normalised words")
    tw.add_argument("input", nargs="+")
    tw.add_argument("output")
    tw.add_argument("--k", type=int, default=5)

    gr = sub.add_parser("grep", help="stripped lines matching a regular expression")
    gr.add_argument("input", nargs="+")
    gr.add_argument("output")
    gr.add_argument("--pattern", default="Hadoop")

    so = sub.add_parser("sort", help="stripped lines in one total order")
    so.add_argument("input", nargs="+")
    so.add_argument("output")

    tp = sub.add_parser("top-ips-in-period", help="busiest client addresses over a range of hours")
    tp.add_argument("input", nargs="+")
    tp.add_argument("output")
    tp.add_argument("--period", required=True, help="half-open hour range a-b, for example 9-17")
    tp.add_argument("--k", type=int, default=5)

    th = sub.add_parser("top-ips-per-hour", help="busiest client addresses of every hour of day")
    th.add_argument("input", nargs="+")
    th.add_argument("output")
    th.add_argument("--k", type=int, default=5)

    vi = sub.add_parser("visits", help="hits of every client address grouped into visits")
    vi.add_argument("input", nargs="+")
    vi.add_argument("output")

    si = sub.add_parser("sales-ingest", help="purchases of a CSV export by month, unreadable times in quarantine")
    si.add_argument("export", help="CSV files with a header")
    si.add_argument("output")

    sr = sub.add_parser("sales-report", help="revenue by location, monthly spending, top 10 customers as CSV")
    sr.add_argument("sales", help="a data folder, or a CSV file with a header")
    sr.add_argument("output")

    se = sub.add_parser("six-hour-export", help="six-hour feature rows split into train_data and test_data")
    se.add_argument("sales", help="a data folder, or a CSV file with a header")
    se.add_argument("output")

    mj = sub.add_parser("movie-join", help="ratings joined with their movies, as JSON key/value lines")
    mj.add_argument("movies")
    mj.add_argument("ratings")
    mj.add_argument("output")
    mj.add_argument("--sorted", action="store_true", help="keep each movie's ratings together, in rating order")

    rr = sub.add_parser("ratings-by-region", help="the join re-keyed by region in 5 region-grouped partitions")
    rr.add_argument("movies")
    rr.add_argument("ratings")
    rr.add_argument("output")
    return p


def main(argv: list[str] | None = None) -> int:
    """Run one job from command-line arguments; returns the exit status."""
    args = _parser().parse_args(argv)
    if args.job == "top-ips-in-period":
        logs.parse_period(args.period)
    spark = build_session(f"meridian-{args.job}", args.master)
    if args.job == "word-count":
        text.run_word_count(spark, args.input, args.output, normalized=not args.raw)
    elif args.job == "top-words":
        text.run_top_words(spark, args.input, args.output, args.k)
    elif args.job == "grep":
        text.run_grep(spark, args.input, args.output, args.pattern)
    elif args.job == "sort":
        text.run_sort(spark, args.input, args.output)
    elif args.job == "top-ips-in-period":
        logs.run_top_ips_in_period(spark, args.input, args.output, args.period, args.k)
    elif args.job == "top-ips-per-hour":
        logs.run_top_ips_per_hour(spark, args.input, args.output, args.k)
    elif args.job == "visits":
        visits.run_access_log_sessions(spark, args.input, args.output)
    elif args.job == "sales-ingest":
        ingest.ingest_sales(spark, args.export, args.output)
    elif args.job == "sales-report":
        sales.run_sales_report_export(spark, args.sales, args.output)
    elif args.job == "six-hour-export":
        sales.run_six_hour_feature_export(spark, args.sales, args.output)
    elif args.job == "movie-join":
        run = movies.run_movie_rating_sorted_join if args.sorted else movies.run_movie_rating_join
        run(spark, args.movies, args.ratings, args.output)
    elif args.job == "ratings-by-region":
        movies.run_ratings_by_region(spark, args.movies, args.ratings, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

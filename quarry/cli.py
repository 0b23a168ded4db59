"""Command-line runner for the jobs.

Run with ``spark-submit`` (or ``python -m quarry`` for a local session)::

    python -m quarry list
    python -m quarry run delay_rate_by_origin --tables /data/tables --threshold 60 --result /data/out/rates
    python -m quarry run keyword_posts --tables /data/tables --keywords spark,data --show 20
    python -m quarry word-count /data/books /data/out/word-counts
    python -m quarry count-matching /data/books --needle val
    python -m quarry delay-rate /data/flights-csv --rule arrived --threshold 50 --out /data/out/rates
    python -m quarry follow live_trending --source /data/landing/posts --work /data/feeds/trending
    python -m quarry current live_trending --work /data/feeds/trending --show 20

``run`` executes a named job over a folder of parquet tables (``<name>.parquet``
each) and writes the result as parquet to ``--result``, a folder that must not
exist yet, or prints the first ``--show`` rows. ``--explain`` prints the
formatted physical plan of the result instead (a job that writes a table
still writes it, since its result reads that table). Job parameters go to the
jobs that take them: ``--threshold``, ``--keywords`` (comma-separated),
``--needle``, ``--k``, ``--n`` and ``--seed``, ``--iterations``; ``--out``
names the folder a loading or exporting job writes to, and ``--work`` the
folder where a stream job keeps its progress, so that running it again with
the same folder resumes where it stopped. ``--model`` names the weights that an
earlier run of the classifier wrote.

``follow`` keeps a feed (a stream over a landing folder) running on a
2-second trigger until stopped, with its progress in ``--work``; starting it
again with the same folder resumes. ``current`` shows a feed's result so far.

``word-count``, ``count-matching`` and ``delay-rate`` read raw files: text
files for the first two, header CSV flight extracts for the delay rate.

Sessions get their cluster settings from ``spark-submit``. Jobs that keep
state (stream checkpoints, quarantines, exports) write under
``spark.checkpoint.dir``, which must name storage shared by all executors.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import airports, arrivals, extracts, flights, loads, menu, models, people, text, trends, tuning, word_index
from quarry.session import apply_scale_settings
from quarry.sources.csv import read_csv
from quarry.sources.files import read_lines
from quarry.sources.tables import FLIGHT_SCHEMA
from quarry.streaming import flights as flight_streams
from quarry.streaming import posts as post_streams
from quarry.streaming import sessions as session_streams
from quarry.streaming import words as word_streams
from quarry.streaming.feeds import FEEDS, follow

# Every job over a folder of tables, by name: (spark, folder, **parameters) -> DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    "delay_rate_by_origin": flights.delay_rate_by_origin_job,
    "delay_rate_by_origin_arrived": flights.delay_rate_arrived_job,
    "delay_rate_by_origin_ranked": flights.delay_rate_ranked_job,
    "weekday_delay_means": flights.weekday_delay_means_job,
    "weekday_delay_means_all": flights.weekday_delay_means_all_job,
    "flight_missing_value_audit": flights.missing_value_audit_job,
    "typed_flight_delays": flights.typed_flight_delays_job,
    "cancelled_flights": flights.cancelled_flights_job,
    "flight_calendar_values": flights.calendar_values_job,
    "delay_rate_by_carrier": flights.delay_rate_by_carrier_job,
    "origin_weekday_delay_rates": flights.origin_weekday_delay_rates_job,
    "worst_origin_per_weekday": flights.worst_origin_per_weekday_job,
    "monthly_delay_means": flights.monthly_delay_means_job,
    "cancellation_code_counts": flights.cancellation_code_counts_job,
    "approx_delay_median_by_origin": flights.approx_delay_median_by_origin_job,
    "delay_rate_by_origin_from_extracts": extracts.delay_rate_by_origin_from_extracts_job,
    "delay_rate_ranked_from_extracts": extracts.delay_rate_ranked_from_extracts_job,
    "load_flight_lines_declared": loads.load_flight_lines_declared_job,
    "load_flight_csv_inferred": extracts.flight_csv_inferred_job,
    "delay_rate_by_origin_arrived_from_csv": extracts.delay_rate_arrived_from_csv_job,
    "late_arrival_classifier": arrivals.late_arrival_classifier_job,
    "text_word_index": word_index.text_word_index_job,
    "pick_flight_fields": loads.pick_flight_fields_job,
    "flight_lines_stream_load": flight_streams.flight_lines_stream_load_job,
    "delay_rate_by_origin_stream": flight_streams.delay_rate_by_origin_stream_job,
    "load_menu_lines": loads.load_menu_lines_job,
    "menu_category_leaders": menu.menu_category_leaders_job,
    "menu_category_max_mean": menu.menu_category_max_mean_job,
    "people_average_age": people.people_average_age_job,
    "load_contacts": loads.load_contacts_job,
    "contact_first_names": people.contact_first_names_job,
    "first_names_union_all": people.first_names_union_all_job,
    "first_names_union_distinct": people.first_names_union_distinct_job,
    "contact_names_inner_join": people.contact_names_inner_join_job,
    "contact_names_left_join": people.contact_names_left_join_job,
    "contact_names_right_join": people.contact_names_right_join_job,
    "load_svm_points": loads.load_svm_points_job,
    "load_regression_points": loads.load_regression_points_job,
    "svm_train_weights": models.svm_train_weights_job,
    "svm_first_feature_weights": models.svm_first_feature_weights_job,
    "svm_predictions": models.svm_predictions_job,
    "svm_training_error": models.svm_training_error_job,
    "linear_regression_weights": models.linear_regression_weights_job,
    "regression_predictions": models.regression_predictions_job,
    "linear_regression_training_mse": models.linear_regression_training_mse_job,
    "baby_name_frequencies": people.baby_name_frequencies_job,
    "most_common_baby_name": people.most_common_baby_name_job,
    "baby_name_totals": people.baby_name_totals_job,
    "baby_name_yearly_ranks": people.baby_name_yearly_ranks_job,
    "contact_groups": people.contact_groups_job,
    "delay_cause_report": flights.delay_cause_report_job,
    "load_drinks_lines": loads.load_drinks_lines_job,
    "baby_name_sample_exact": people.baby_name_sample_exact_job,
    "export_baby_names_json": people.export_baby_names_json_job,
    "hashtag_occurrences": trends.hashtag_occurrences_job,
    "keyword_posts": trends.keyword_posts_job,
    "related_hashtags": trends.related_hashtags_job,
    "posts_archive_stream": post_streams.posts_archive_stream_job,
    "trending_tags_60s": post_streams.trending_tags_60s_job,
    "trending_tags_10s": post_streams.trending_tags_10s_job,
    "trending_tags_by_arrival": post_streams.trending_tags_by_arrival_job,
    "trending_tags_keywords": post_streams.trending_tags_keywords_job,
    "trending_tags_live": post_streams.trending_tags_live_job,
    "tag_window_totals": post_streams.tag_window_totals_job,
    "tag_counts_running": post_streams.tag_counts_running_job,
    "tag_window_counts_watermarked": post_streams.tag_window_counts_watermarked_job,
    "approx_distinct_tags_per_window": trends.approx_distinct_tags_per_window_job,
    "word_count": text.word_count_job,
    "word_count_by_word": text.word_count_by_word_job,
    "word_count_by_frequency": text.word_count_by_frequency_job,
    "top_words": text.top_words_job,
    "line_stats": text.line_stats_job,
    "line_frequencies": text.line_frequencies_job,
    "matching_line_count": text.matching_line_count_job,
    "lines_containing": text.lines_containing_job,
    "approx_distinct_words": text.approx_distinct_words_job,
    "word_count_stream": word_streams.word_count_stream_job,
    "airport_ranks": airports.airport_ranks_job,
    "missed_connections": airports.missed_connections_job,
    "posting_sessions_stream": session_streams.posting_sessions_stream_job,
    "svm_cross_validation": tuning.svm_cross_validation_job,
}

# Delay-rate rules for header CSV extracts, by name.
DELAY_RULES = {
    "origin": flights.delay_rate_by_origin,
    "arrived": flights.delay_rate_arrived,
    "ranked": flights.delay_rate_ranked,
}

# Job parameters the command line can set, with how to read them.
PARAMETERS: dict[str, Callable[[str], object]] = {
    "threshold": float,
    "keywords": lambda s: [k for k in s.split(",") if k],
    "needle": str,
    "k": int,
    "n": int,
    "seed": int,
    "iterations": int,
    "lateness": str,
    "out": str,
    "work": str,
    "model": str,
}


def job_parameters(job: Callable[..., DataFrame]) -> list[str]:
    """The command-line parameters a job accepts."""
    return [p for p in inspect.signature(job).parameters if p in PARAMETERS]


def emit(df: DataFrame, out: str | None, show: int | None, explain: bool = False) -> None:
    """Print the plan, write ``df`` as parquet to ``out`` (which must not exist), or print its first rows."""
    if explain:
        df.explain("formatted")
    elif out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show or 20, truncate=False)


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("quarry").getOrCreate()
    apply_scale_settings(spark)
    return spark


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    sub.add_parser("list", help="list the jobs and their parameters")

    run = sub.add_parser("run", help="run a job over a folder of parquet tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--result", help="folder for the result as parquet (must not exist)")
    run.add_argument("--show", type=int, help="print this many result rows instead of writing")
    run.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    for name in PARAMETERS:
        run.add_argument(f"--{name}", help=f"job parameter {name}, where the job takes it")

    wc = sub.add_parser("word-count", help="count words of text files into (word,count) lines")
    wc.add_argument("input", help="text files or a folder of them")
    wc.add_argument("output", help="output folder (must not exist)")

    cm = sub.add_parser("count-matching", help="count text lines containing a substring")
    cm.add_argument("input", help="text files or a folder of them")
    cm.add_argument("--needle", default="val")

    fo = sub.add_parser("follow", help="run a feed over a landing folder until stopped")
    fo.add_argument("feed", choices=sorted(FEEDS))
    fo.add_argument("--source", required=True, help="folder where the feed's parquet files land")
    fo.add_argument("--work", required=True, help="folder for progress and output; reuse it to resume")
    fo.add_argument("--every", default="2 seconds", help="trigger interval (default 2 seconds)")
    fo.add_argument("--once", action="store_true", help="read what has landed, then stop")
    fo.add_argument("--keywords", help="comma-separated keywords for the hashtag feeds")

    cu = sub.add_parser("current", help="show or write a feed's result so far")
    cu.add_argument("feed", choices=sorted(FEEDS))
    cu.add_argument("--work", required=True, help="the feed's work folder")
    cu.add_argument("--result", help="folder for the result as parquet (must not exist)")
    cu.add_argument("--show", type=int, help="print this many rows")

    dr = sub.add_parser("delay-rate", help="late-departure percentage per origin from header CSV extracts")
    dr.add_argument("input", help="CSV files with the 29-column header, or a folder of them")
    dr.add_argument("--rule", choices=sorted(DELAY_RULES), default="origin",
                    help="origin: known departure delays; arrived: flights with an arrival delay; "
                         "ranked: unparsable delays on time, sorted, with the origin count")
    dr.add_argument("--threshold", type=float, help="default 50, or 70 for the ranked rule")
    dr.add_argument("--out", help="output folder as parquet (must not exist); prints when absent")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            params = job_parameters(job)
            print(name + (f"  [{', '.join('--' + p for p in params)}]" if params else ""))
        for name, feed in FEEDS.items():
            print(f"feed {name}: {feed.about}")
        return 0

    spark = _session()
    if args.command == "run":
        job = JOBS[args.job]
        kwargs = {
            p: PARAMETERS[p](getattr(args, p))
            for p in job_parameters(job)
            if getattr(args, p) is not None
        }
        emit(job(spark, args.tables, **kwargs), args.result, args.show, args.explain)
    elif args.command == "follow":
        keywords = PARAMETERS["keywords"](args.keywords) if args.keywords else ()
        query = follow(spark, args.feed, args.source, args.work, None if args.once else args.every, keywords)
        if not args.once:
            query.awaitTermination()
    elif args.command == "current":
        emit(FEEDS[args.feed].current(spark, args.work), args.result, args.show)
    elif args.command == "word-count":
        counts = text.word_count(read_lines(spark, args.input))
        text.write_word_counts(counts, args.output)
    elif args.command == "count-matching":
        lines = read_lines(spark, args.input)
        print(text.matching_line_count(lines, args.needle).first()["lines"])
    elif args.command == "delay-rate":
        rows = read_csv(spark, args.input, header=True, schema=FLIGHT_SCHEMA)
        rule = DELAY_RULES[args.rule]
        rates = rule(rows) if args.threshold is None else rule(rows, args.threshold)
        emit(rates, args.out, None)
    return 0


if __name__ == "__main__":
    sys.exit(main())

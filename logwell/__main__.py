"""Command line: run a named query into a table, or start a streaming job.

    python -m logwell query NAME --tables DIR --out PATH [--format parquet]
    python -m logwell stream click-counters --source DIR --root PATH --checkpoint PATH [--available-now]

Queries are looked up by name in the plan modules; see ``--help``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwell.plans import agents, blocklist, clicks, counters, messages, reports, visits, words
from logwell.sources.streams import file_stream, kafka_messages, kafka_options, socket_lines
from logwell.sources.tables import read_table
from logwell.streaming import clicks as click_jobs
from logwell.streaming import feeds, load, state, store
from logwell.streaming import words as word_jobs

PLAN_MODULES = (clicks, visits, reports, counters, messages, words, blocklist, agents)

# Job name: the table whose rows it streams, its lookup table if any, the job and its options.
STREAM_JOBS = {
    "click-counters": ("access_messages", None, click_jobs.click_counter_job, {}),
    "deduplicated-click-counters": ("access_messages", None, click_jobs.dedup_click_counter_job, {}),
    "hourly-clicks": ("access_messages", None, click_jobs.hourly_click_job, {}),
    "course-totals": ("access_messages", None, click_jobs.course_total_job, {}),
    "counter-store": ("access_messages", None, store.counter_store_job, {}),
    "access-log-load": ("access_messages", None, load.load_job, {}),
    "landing": ("access_messages", None, click_jobs.landing_job, {}),
    "word-counts": ("text_lines", None, word_jobs.batch_count_job, {}),
    "sql-word-counts": ("text_lines", None, word_jobs.batch_sql_job, {}),
    "running-word-counts": ("text_lines", None, state.running_total_job, {}),
    "seeded-running": ("text_lines", "initial_counts", state.seeded_running_job, {}),
    "sliding-word-counts": ("text_lines", None, word_jobs.sliding_count_job, {}),
    "daily-word-counts": ("text_lines", None, state.daily_word_count_job, {}),
    "message-word-counts": ("word_messages", None, word_jobs.batch_count_job, {"time_col": "msg_time", "decode": True}),
    "message-field-counts": ("word_messages", None, word_jobs.batch_count_job,
                             {"time_col": "msg_time", "decode": True, "sep": ",", "token_col": "field"}),
    "recoverable-word-count": ("word_messages", "stop_words", word_jobs.recoverable_word_count_job, {}),
    "running-filtered-word-counts": ("word_messages", "stop_words", state.running_filtered_count_job, {}),
    "blocklist-filter": ("keyed_lines", "blocked_keys", feeds.blocklist_filter_job, {}),
    "agent-bodies": ("agent_events", None, feeds.agent_body_count_job, {}),
    "word-summaries": ("text_lines", None, word_jobs.word_summary_job, {}),
    "word-preview": ("text_lines", None, word_jobs.preview_job, {}),
}

# These jobs write no tables: their results are in the checkpoint or on the console.
WITHOUT_ROOT = {"hourly-clicks", "course-totals", "running-word-counts", "daily-word-counts",
                "running-filtered-word-counts", "word-preview"}


def find_query(name: str):
    """The query function called ``name`` in one of the plan modules."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def run_query(spark: SparkSession, name: str, tables: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Run query ``name`` over ``tables`` and write its rows to ``out``."""
    df = find_query(name)(spark, tables)
    df.write.mode("overwrite").format(fmt).save(out)
    return df


def open_source(spark: SparkSession, table: str, args: argparse.Namespace) -> DataFrame:
    """The stream that ``args`` names: landed files, a Kafka topic (messages) or a socket (lines)."""
    if args.kafka:
        if not table.endswith("_messages") or not args.topic:
            raise SystemExit("--kafka needs --topic and a job that reads messages")
        return kafka_messages(spark, kafka_options(args.kafka, args.topic, starting_offsets=args.starting_offsets,
                                                   group_id=args.group))
    if args.socket:
        if not table.endswith("_lines"):
            raise SystemExit("--socket needs a job that reads lines")
        host, _, port = args.socket.rpartition(":")
        return socket_lines(spark, host, int(port)).withColumn("line_id", F.lit(None).cast("long"))
    return file_stream(spark, args.source, table, max_files_per_trigger=args.max_files)


def start_stream(spark: SparkSession, job: str, args: argparse.Namespace):
    """Start streaming job ``job`` with the locations in ``args``; returns the query."""
    table, lookup, start, options = STREAM_JOBS[job]
    if lookup and not args.tables:
        raise SystemExit(f"{job} needs --tables, the folder of {lookup}")
    lookups = [read_table(spark, args.tables, lookup)] if lookup else []
    stream = open_source(spark, table, args)
    if job in WITHOUT_ROOT:
        return start(stream, *lookups, args.checkpoint, available_now=args.available_now, **options)
    if not args.root:
        raise SystemExit(f"{job} needs --root, the folder it writes to")
    return start(stream, *lookups, args.root, args.checkpoint, available_now=args.available_now, **options)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logwell", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query and write its rows")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder of the input tables")
    q.add_argument("--out", required=True, help="output path")
    q.add_argument("--format", default="parquet")
    s = sub.add_parser("stream", help="start a streaming job")
    s.add_argument("job", choices=STREAM_JOBS)
    live = s.add_mutually_exclusive_group(required=True)
    live.add_argument("--source", help="folder where the stream's files land")
    live.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers of the topic to read")
    live.add_argument("--socket", metavar="HOST:PORT", help="server that sends lines")
    s.add_argument("--topic", help="Kafka topic, or several separated by commas")
    s.add_argument("--group", help="Kafka consumer group")
    s.add_argument("--starting-offsets", default="latest", help="where a new checkpoint starts in the topic")
    s.add_argument("--tables", help="folder of lookup tables (stop words, blocklist, seed totals)")
    s.add_argument("--root", help="output folder of the job; not needed if its results stay in the checkpoint")
    s.add_argument("--checkpoint", required=True, help="checkpoint folder (on shared storage)")
    s.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    s.add_argument("--available-now", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logwell-{args.command}").getOrCreate()
    if args.command == "query":
        run_query(spark, args.name, args.tables, args.out, args.format)
    else:
        start_stream(spark, args.job, args).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])

"""Run one job over a folder of tables, or reduce a stream until it is stopped.

    python -m tracefold --list
    python -m tracefold <job> <tables_dir> <output_dir> [--mode overwrite]
    python -m tracefold reduce <state_dir> --servers kafka:9092 --topics logs,logs-retry
    python -m tracefold reduce <state_dir> --landing /data/landing
    python -m tracefold reduce <state_dir> --servers kafka:9092 --topics logs --redis cache:6379
"""

from __future__ import annotations

import argparse
import functools
import inspect
import sys

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tracefold import jobs, landed_jobs, upkeep_jobs

FOLD_EVERY = 360  # batches between folds of the store: an hour of 10 s batches


def available_jobs() -> dict:
    """Public functions of the job modules that take ``(spark, tables_dir)``."""
    found = {}
    for module in (jobs, landed_jobs, upkeep_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            own = fn.__module__ == module.__name__ and not name.startswith("_")
            if own and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def start_reduction(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the endless reduction of a topic list or a landing folder into ``<state_dir>/store``, or of topics into a Redis store."""
    from tracefold.files import reduce_landing
    from tracefold.plans.store import ParquetStore
    from tracefold.sources.broker import read_topics
    from tracefold.sources.kv import RedisStore
    from tracefold.streaming import live
    from tracefold.streaming.reduce import reduce_records

    if args.redis:
        nodes, topics = args.redis.split(","), args.topics.split(",")
        read = functools.partial(read_topics, spark, args.servers, args.topics, max_offsets_per_trigger=args.offsets_per_batch)
        live.inspect_records(read(), f"{args.state_dir}/inspected", f"{args.state_dir}/inspected-checkpoint", {"processingTime": args.every}, topics)
        store = RedisStore(spark, nodes, cluster=len(nodes) > 1)
        return live.reduce_records_to_kv(read(), store, f"{args.state_dir}/live-checkpoint", {"processingTime": args.every}, topics, "drop")
    store = ParquetStore(spark, f"{args.state_dir}/store")
    checkpoint = f"{args.state_dir}/checkpoint"
    trigger = {"processingTime": args.every}
    if args.landing:
        return reduce_landing(spark, args.landing, store, checkpoint, trigger, max_files_per_trigger=args.files_per_batch, compact_every=args.fold_every)
    records = read_topics(spark, args.servers, args.topics, max_offsets_per_trigger=args.offsets_per_batch)
    return reduce_records(records, store, checkpoint, trigger, args.topics.split(","), "drop", compact_every=args.fold_every)


def reduce_command(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tracefold reduce", description="Reduce log messages as they arrive, until stopped; malformed ones are quarantined.")
    parser.add_argument("state_dir", help="shared folder for the store and the stream's progress")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topics", help="comma-separated broker topics; needs --servers")
    source.add_argument("--landing", help="folder in which JSON Lines files land")
    parser.add_argument("--servers", help="broker addresses")
    parser.add_argument("--redis", help="address of a Redis server, or of all nodes of a cluster, to fill instead of the table store; needs --topics")
    parser.add_argument("--every", default="10 seconds", help="time between batches")
    parser.add_argument("--fold-every", type=int, default=FOLD_EVERY, help="batches between folds of the store")
    parser.add_argument("--files-per-batch", type=int, default=1000)
    parser.add_argument("--offsets-per-batch", type=int, default=5_000_000)
    args = parser.parse_args(argv)
    if args.topics and not args.servers:
        parser.error("--topics needs --servers")
    if args.redis and not args.topics:
        parser.error("--redis needs --topics")
    return args


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    from tracefold.session import build_session

    if argv[:1] == ["reduce"]:
        args = reduce_command(argv[1:])
        spark = build_session(app_name="tracefold-reduce")
        start_reduction(spark, args)
        spark.streams.awaitAnyTermination()
        return 0
    parser = argparse.ArgumentParser(prog="tracefold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list; or reduce, see reduce --help")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output_dir", nargs="?", help="where the result is written as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="DataFrameWriter save mode")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("job, tables_dir and output_dir are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"tracefold-{args.job}")
    found[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point: run one job over a landing folder.

    python -m keyloom <job> --input <landing folder> --output <output folder>
    python -m keyloom query --name <query> --input <landing folder> --output <folder>

Batch jobs read the landed topic tables (``<name>.parquet``) in ``--input`` and
write their tables under ``--output``.  Streaming jobs (``*_stream``, ``feed_ingest``, ``feed_to_index``) watch
``--input`` for landed topic files and keep their checkpoint in
``--checkpoint`` (default ``<output>/_checkpoint``); rerunning resumes.  ``query``
runs any batch query of ``keyloom.plans`` and writes its rows as Parquet.
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import SparkSession

from keyloom import session
from keyloom.plans import colors, posts, profiles, transactions, words
from keyloom.sources import documents, landing

BATCH = {
    "account_balance": transactions.run_account_balance,
    "transactions_decode": transactions.run_transactions_decode,
    "table_to_json": transactions.run_table_to_json,
    "word_count": words.run_word_count,
    "favourite_color_count": colors.run_favourite_color_count,
    "changelog_table": profiles.run_changelog_table,
    "compact_topic": profiles.run_compact_topic,
    "purchase_enrichment": profiles.run_purchase_enrichment,
    "json_to_table": posts.run_json_to_table,
    "post_indexing_resume": posts.run_post_indexing_resume,
}


def _post_indexing(spark: SparkSession, input_dir: str, output_dir: str) -> dict[str, str]:
    feed = landing.topic_table(spark, input_dir, posts.FEED)
    seed_path = landing.table_path(input_dir, posts.INDEX)
    seed = spark.read.parquet(seed_path) if documents.exists(spark, seed_path) else None
    return posts.run_post_indexing(spark, feed, seed, output_dir)


BATCH["post_indexing"] = _post_indexing


def batch_queries() -> dict:
    """Every batch query of the plan modules, by name (``query_<name>`` functions)."""
    from keyloom.plans import accounts, health

    out = {}
    for module in (transactions, accounts, words, colors, profiles, posts, health):
        for attr in dir(module):
            if attr.startswith("query_"):
                out[attr.removeprefix("query_")] = getattr(module, attr)
    return out


def _streams():
    from keyloom.streaming import jobs

    def filters(spark: SparkSession, args):
        return spark.read.parquet(args.filters)

    def out(args, name: str) -> str:
        return os.path.join(args.output, name)

    return {
        "word_count_stream": lambda s, a: jobs.start_word_count(s, a.input, a.output, a.checkpoint, available_now=a.once),
        "account_balance_stream": lambda s, a: jobs.start_account_balance(s, a.input, a.output, a.checkpoint, available_now=a.once),
        "favourite_color_count_stream": lambda s, a: jobs.start_favourite_color_count(
            s, a.input, a.output, a.checkpoint, available_now=a.once
        ),
        "purchase_enrichment_stream": lambda s, a: jobs.start_purchase_enrichment(
            s, a.profiles, a.input, a.output, a.checkpoint, available_now=a.once
        ),
        "post_indexing_stream": lambda s, a: jobs.start_post_indexing(
            s, a.input, out(a, "post_index"), out(a, "rejects"), a.checkpoint, available_now=a.once
        ),
        "feed_ingest": lambda s, a: jobs.start_feed_ingest(
            s, a.input, filters(s, a), out(a, "feed-posts"), a.checkpoint, available_now=a.once
        ),
        "feed_to_index": lambda s, a: jobs.start_feed_to_index(s, a.input, filters(s, a), a.output, a.checkpoint, available_now=a.once),
    }


# Streams that need one more input, and the option that names it.
NEEDS = {"purchase_enrichment_stream": "profiles", "feed_ingest": "filters", "feed_to_index": "filters"}


def main(argv: list[str] | None = None) -> None:
    streams = _streams()
    parser = argparse.ArgumentParser(prog="keyloom", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*BATCH, *streams, "query"]))
    parser.add_argument("--name", help="query: the batch query to run")
    parser.add_argument("--input", required=True, help="landing folder (batch) or watched folder (stream)")
    parser.add_argument("--output", required=True, help="output folder")
    parser.add_argument("--checkpoint", help="stream checkpoint folder (default <output>/_checkpoint)")
    parser.add_argument("--filters", help="feed_ingest, feed_to_index: table of tracked terms and followed authors")
    parser.add_argument("--profiles", help="purchase_enrichment_stream: watched folder of the profile topic")
    parser.add_argument("--once", action="store_true", help="stream: process what has landed, then stop")
    args = parser.parse_args(argv)
    if args.job in NEEDS and getattr(args, NEEDS[args.job]) is None:
        parser.error(f"{args.job} needs --{NEEDS[args.job]}")
    builder = SparkSession.builder.appName(f"keyloom-{args.job}")
    for key, value in session.CLUSTER_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    session.ensure_conf(spark)
    if args.job in BATCH:
        print(json.dumps(BATCH[args.job](spark, args.input, args.output)))
        return
    if args.job == "query":
        queries = batch_queries()
        if args.name not in queries:
            parser.error(f"--name must be one of: {', '.join(sorted(queries))}")
        queries[args.name](spark, args.input).write.mode("errorifexists").parquet(args.output)
        print(json.dumps({"rows": args.output}))
        return
    args.checkpoint = args.checkpoint or os.path.join(args.output, "_checkpoint")
    started = streams[args.job](spark, args)
    if args.once:
        for query in started if isinstance(started, list) else [started]:
            query.awaitTermination()
    else:
        spark.streams.awaitAnyTermination()  # one that fails ends the job


if __name__ == "__main__":
    main()

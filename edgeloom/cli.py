"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import counting, ranking, triangles
from edgeloom.jobs.errors import RunMismatchError, ValidationError
from edgeloom.jobs.ingest import EdgeLoader
from edgeloom.jobs.maintenance import (
    EdgeTable,
    FollowerCountTable,
    publish_follow_history,
)
from edgeloom.operators.triangle_search import STRATEGIES
from edgeloom.queries.catalog import all_queries
from edgeloom.session import build_session
from edgeloom.sources.edge_files import (
    ERROR_POLICIES,
    parse_edges,
    read_edges_csv,
    read_ranks,
)
from edgeloom.sources.filesystem import UnusablePathError
from edgeloom.sources.tables import EVENT_SCHEMA
from edgeloom.streaming import edges as edge_streams
from edgeloom.streaming import events as event_streams
from edgeloom.streaming.replay import read_text_stream, read_parquet_stream

EDGE_STREAMS = {
    "follower-count": edge_streams.FollowerCountStream,
    "path-count": edge_streams.PathCountStream,
    "triangle-count": edge_streams.TriangleCountStream,
}
EVENT_STREAMS = {
    "edge-state": event_streams.EdgeStateStream,
    "daily-follows": event_streams.DailyFollowStream,
    "trending": event_streams.TrendingStream,
    "follow-bursts": event_streams.FollowBurstStream,
    "follow-backs": event_streams.FollowBackStream,
}
MAINTAINED_TABLES = {"edges": EdgeTable, "follower-counts": FollowerCountTable}

# Argument definitions for all subcommands. Each is passed to the job as a keyword argument.
ARGUMENTS = {
    "input_dir": {"help": "file or folder to read"},
    "output_dir": {"help": "folder to write"},
    "output_prefix": {
        "help": "iteration i is written to the folder named by this prefix plus i"
    },
    "table_dir": {"help": "folder in which the job keeps its tables"},
    "events_dir": {"help": "Parquet files of follow events"},
    "data_dir": {"help": "folder of Parquet tables"},
    "batch": {"help": "label of this input; one that has been applied is skipped"},
    "k": {"type": int, "help": "number of chains, and of pages in each"},
    "query": {
        "choices": list(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": [*EDGE_STREAMS, *EVENT_STREAMS]},
    "table": {"choices": list(MAINTAINED_TABLES)},
    "--on-error": {
        "choices": ERROR_POLICIES,
        "help": "what an unreadable line does (default: fail)",
    },
    "--max-id": {"type": int, "help": "use only the ids below this"},
    "--strategy": {"choices": STRATEGIES, "help": "how the joins run"},
    "--iterations": {"type": int},
    "--alpha": {"type": float, "help": "probability of a random jump"},
    "--sink": {"type": int, "help": "dummy id whose incoming rank is dangling mass"},
    "--strict": {
        "action": "store_true",
        "help": "load nothing if any line is unreadable",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--output-dir": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a built-in query on a folder of tables."""
    result = all_queries()[query](spark, data_dir)
    if output_dir is None:
        result.show()
    else:
        result.write.parquet(output_dir)


def run_stream(
    spark: SparkSession,
    stream: str,
    input_dir: str,
    table_dir: str,
    every: str | None = None,
) -> None:
    """Incrementally process new edge text files or Parquet event files in a folder."""
    if stream in EDGE_STREAMS:
        job_cls = EDGE_STREAMS[stream]
        stream_df = parse_edges(read_text_stream(spark, input_dir), on_error="drop")
    else:
        job_cls = EVENT_STREAMS[stream]
        stream_df = read_parquet_stream(spark, input_dir, EVENT_SCHEMA)
    job_cls(spark, table_dir).start(stream_df, every).awaitTermination()


def ingest(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    batch: str,
    strict: bool = False,
) -> None:
    """Load a Parquet table of numbered raw lines into the edge and quarantine tables."""
    loader = EdgeLoader(spark, table_dir)
    (loader.load_strictly if strict else loader.load)(
        spark.read.parquet(input_dir), batch
    )


def create_table(
    spark: SparkSession,
    table: str,
    input_dir: str,
    table_dir: str,
    on_error: str = "fail",
) -> None:
    """Initialize an edge or follower count table from a crawl in CSV files."""
    MAINTAINED_TABLES[table](spark, table_dir).create(
        read_edges_csv(spark, input_dir, on_error)
    )


def merge_events(
    spark: SparkSession, table: str, events_dir: str, table_dir: str, batch: str
) -> None:
    """Merge a batch of follow events into an edge or follower count table."""
    MAINTAINED_TABLES[table](spark, table_dir).merge_events(
        spark.read.parquet(events_dir), batch
    )


def rank_resumably(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    on_error: str = "fail",
    **options: float,
) -> None:
    """Run PageRank on CSV edge files, resuming from the last checkpointed iteration."""
    ranking.ResumableRanking(spark, table_dir).run(
        read_edges_csv(spark, input_dir, on_error), **options
    )


def rank_strictly(
    spark: SparkSession, input_dir: str, output_dir: str, on_error: str = "fail"
) -> None:
    """Audit pagerank.txt against edges.txt into 'report', and if it is sound rank into 'ranks'."""
    links = read_edges_csv(spark, f"{input_dir}/{ranking.LINK_FILE}", on_error)
    ranks = read_ranks(spark, f"{input_dir}/{ranking.RANK_FILE}")
    ranking.validate_and_rank(links, ranks, f"{output_dir}/report").write.parquet(
        f"{output_dir}/ranks"
    )


def rank_input(
    spark: SparkSession, input_dir: str, output_dir: str, on_error: str = "fail"
) -> None:
    """Convert CSV edge files to rank-files input, with a page-to-account mapping table."""
    ranking.write_rank_input(read_edges_csv(spark, input_dir, on_error), output_dir)


def follow_history(
    spark: SparkSession,
    input_dir: str,
    events_dir: str,
    table_dir: str,
    on_error: str = "fail",
) -> None:
    """Write each follow's validity period, from a crawl in CSV files and subsequent events."""
    publish_follow_history(
        read_edges_csv(spark, input_dir, on_error),
        spark.read.parquet(events_dir),
        table_dir,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgeloom", description="Analytics for large follow and link graphs."
    )
    add = partial(
        _add_job, parser.add_subparsers(required=True, metavar="JOB").add_parser
    )
    add("follower-count-tsv", counting.follower_count_tsv, "input_dir", "output_dir")
    add(
        "follower-count-tuples",
        counting.follower_count_tuples,
        "input_dir",
        "output_dir",
    )
    add("follower-count-csv", counting.follower_count_csv, "input_dir", "output_dir")
    add("last-word-count", counting.last_word_count, "input_dir", "output_dir")
    add("path-count", counting.path_count, "input_dir", "output_dir", "--on-error")
    add(
        "triangles-two-stage",
        triangles.triangles_two_stage,
        "input_dir",
        "output_dir",
        "--on-error",
        "--max-id",
    )
    add(
        "triangles-no-return",
        triangles.triangles_no_return,
        "input_dir",
        "--on-error",
        "--max-id",
        "--strategy",
    )
    add(
        "triangles-closed-walks",
        triangles.triangles_closed_walks,
        "input_dir",
        "--on-error",
        "--max-id",
        "--strategy",
    )
    add(
        "triangles-set-lookup",
        triangles.triangles_set_lookup,
        "input_dir",
        "--on-error",
        "--max-id",
        "--strategy",
    )
    add("chain-files", ranking.write_chain_files, "k", "output_dir")
    add("rank-chains", ranking.rank_chains, "k", "--iterations", "--alpha")
    add(
        "rank-files",
        ranking.rank_from_files,
        "input_dir",
        "output_prefix",
        "--on-error",
        "--iterations",
        "--alpha",
    )
    add(
        "rank-resumably",
        rank_resumably,
        "input_dir",
        "table_dir",
        "--on-error",
        "--iterations",
        "--alpha",
        "--sink",
    )
    add("rank-strictly", rank_strictly, "input_dir", "output_dir", "--on-error")
    add("rank-input", rank_input, "input_dir", "output_dir", "--on-error")
    add("ingest", ingest, "input_dir", "table_dir", "batch", "--strict")
    add("create-table", create_table, "table", "input_dir", "table_dir", "--on-error")
    add("merge-events", merge_events, "table", "events_dir", "table_dir", "batch")
    add(
        "follow-history",
        follow_history,
        "input_dir",
        "events_dir",
        "table_dir",
        "--on-error",
    )
    add("stream", run_stream, "stream", "input_dir", "table_dir", "--every")
    add("query", run_query, "query", "data_dir", "--output-dir")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 2 for a usage error, and 1 for an invalid input or output folder."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("edgeloom").setLevel(logging.INFO)
    try:
        job(build_session(), **options)
    except (
        RunMismatchError,
        FileExistsError,
        UnusablePathError,
        ValidationError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _add_job(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    job: Callable[..., DataFrame | None],
    *arguments: str,
) -> None:
    summary = inspect.getdoc(job).splitlines()[0]
    # Suppress unspecified options so that the job's own defaults apply.
    parser = add_parser(
        name, help=summary, description=summary, argument_default=argparse.SUPPRESS
    )
    parser.set_defaults(job=job)
    for argument in arguments:
        parser.add_argument(argument, **ARGUMENTS[argument])

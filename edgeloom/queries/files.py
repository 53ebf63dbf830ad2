"""Queries that run the file jobs and text audits on the raw lines in the input tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import counting, triangles
from edgeloom.jobs.errors import ValidationError
from edgeloom.jobs.ingest import EdgeLoader
from edgeloom.jobs.ranking import LINK_FILE, rank_from_files
from edgeloom.operators import text
from edgeloom.queries.folders import export_lines, export_rank_input, output_folder
from edgeloom.queries.paths import CLOSING_EDGES_SQL
from edgeloom.queries.sql import CLOSED_WALKS, DEGREES, LATER_FOLLOWS, parse_id_sql
from edgeloom.queries.triangles import (
    AS_WALKS,
    BY_SET_LOOKUP,
    NO_RETURN_TRIANGLES_SQL,
    WITHOUT_RETURNS,
)
from edgeloom.sources import tables
from edgeloom.sources.edge_files import (
    MALFORMED_LINE_MESSAGE,
    format_edge_lines,
    read_edges,
    read_edges_csv,
    read_lines,
)
from edgeloom.sources.filesystem import Folder
from edgeloom.sources.literals import create_dataframe

logger = logging.getLogger(__name__)

TEXT_EDGES_SQL = f"WITH {LATER_FOLLOWS} SELECT * FROM edges"


def edges_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw edge files with the text reader, dropping malformed lines."""
    return read_edges(spark, _export_edge_files(spark, data_dir), on_error="drop")


CSV_EDGES_SQL = rf"""
WITH fields AS (
    SELECT regexp_replace(split_part(line_text, ',', 1), '^"(.*)"$', '\1') AS follower,
           regexp_replace(split_part(line_text, ',', 2), '^"(.*)"$', '\1') AS followed
    FROM edge_lines)
SELECT {parse_id_sql("follower")} AS src, {parse_id_sql("followed")} AS dst
FROM fields WHERE src IS NOT NULL AND dst IS NOT NULL"""


def edges_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw edge files with the typed CSV reader, accepting quoted fields and dropping malformed lines."""
    return read_edges_csv(spark, _export_edge_files(spark, data_dir), on_error="drop")


EVEN_TOKEN_COUNT_SQL = """
SELECT id, count(*) AS followers
FROM (SELECT unnest(tokens) AS id, generate_subscripts(tokens, 1) AS place
      FROM (SELECT regexp_extract_all(line_text, '[^,]+') AS tokens FROM edge_lines))
WHERE place % 2 = 0 GROUP BY id"""


def follower_count_tsv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers using each line's even-numbered fields and write sorted TSV files."""
    return counting.follower_count_tsv(
        spark, _export_edge_files(spark, data_dir), output_folder(spark)
    )


LAST_FIELD_COUNT_SQL = """
SELECT string_split(rtrim(line_text, ','), ',')[-1] AS id, count(*) AS followers
FROM edge_lines WHERE NOT regexp_full_match(line_text, ',+') GROUP BY id"""


def follower_count_tuple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers using each line's last field and write the results as text tuples."""
    return counting.follower_count_tuples(
        spark, _export_edge_files(spark, data_dir), output_folder(spark)
    )


def follower_count_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count followers using each line's last field and write a single CSV file."""
    return counting.follower_count_csv(
        spark, _export_edge_files(spark, data_dir), output_folder(spark)
    )


READER_DISAGREEMENTS_SQL = f"""
WITH by_second AS (
    SELECT string_split(rtrim(line_text, ','), ',')[2] AS id, count(*) AS followers
    FROM edge_lines WHERE id IS NOT NULL GROUP BY id)
SELECT id, coalesce(s.followers, 0) AS by_second_field, coalesce(l.followers, 0) AS by_last_field,
       coalesce(e.followers, 0) AS by_even_tokens
FROM by_second s FULL JOIN ({LAST_FIELD_COUNT_SQL}) l USING (id) FULL JOIN ({EVEN_TOKEN_COUNT_SQL}) e USING (id)
WHERE by_second_field <> by_last_field OR by_last_field <> by_even_tokens"""


def reader_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose follower count differs between line parsers."""
    return text.reader_disagreements(tables.edge_lines(spark, data_dir))


LAST_WORD_COUNT_SQL = """
SELECT regexp_extract(line_text, '([^ ]+) *$', 1) AS token, count(*) AS n
FROM text_lines WHERE NOT regexp_full_match(line_text, ' +') GROUP BY token"""


def last_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word ends a line in the posts, reading text files and writing result files."""
    return counting.last_word_count(
        spark, export_lines(tables.text_lines(spark, data_dir)), output_folder(spark)
    )


WORD_COUNT_SQL = """
SELECT token, count(*) AS n, count(*) FILTER (is_last) AS n_last
FROM (SELECT unnest(words) AS token, generate_subscripts(words, 1) = len(words) AS is_last
      FROM (SELECT regexp_extract_all(line_text, '[^ ]+') AS words FROM text_lines))
GROUP BY token"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word occurs in the posts and how often it ends a line."""
    return text.word_count(tables.text_lines(spark, data_dir))


RAW_PATH_COUNT_SQL = f"""
WITH {LATER_FOLLOWS}, {DEGREES} SELECT coalesce(sum(in_degree * out_degree), 0)::BIGINT AS paths FROM degrees"""


def path_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop paths in the raw edge files. There are far too many to enumerate."""
    return counting.path_count(
        spark,
        _export_edge_files(spark, data_dir),
        output_folder(spark),
        on_error="drop",
    )


TWO_STAGE_TRIANGLES_SQL = f"""
SELECT (SELECT count(*) FROM ({CLOSING_EDGES_SQL})) AS closing_edges, triangles FROM ({NO_RETURN_TRIANGLES_SQL})"""


def triangles_two_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crawl's triangles by materializing the closing edges, then matching them to existing edges."""
    edges_path = export_lines(format_edge_lines(tables.follow_rows(spark, data_dir)))
    return triangles.triangles_two_stage(
        spark, edges_path, output_folder(spark), on_error="drop"
    )


RAW_NO_RETURN_TRIANGLES_SQL = f"""
WITH {LATER_FOLLOWS}, {CLOSED_WALKS} SELECT {WITHOUT_RETURNS} AS triangles FROM closed_walks"""


def triangles_no_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the raw edge files, excluding two-hop paths that return to their source."""
    return triangles.triangles_no_return(
        spark, _export_edge_files(spark, data_dir), on_error="drop"
    )


CSV_WALK_TRIANGLES_SQL = f"""
WITH edges AS ({CSV_EDGES_SQL}), {CLOSED_WALKS} SELECT {AS_WALKS} AS triangles FROM closed_walks"""


def triangles_closed_walks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles as closed walks, reading the raw edge files as typed CSV."""
    return triangles.triangles_closed_walks(
        spark, _export_edge_files(spark, data_dir), on_error="drop"
    )


RAW_SET_LOOKUP_TRIANGLES_SQL = f"""
WITH {LATER_FOLLOWS}, {CLOSED_WALKS} SELECT {BY_SET_LOOKUP} AS triangles FROM closed_walks"""


def triangles_set_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the raw edge files by checking each edge against follower sets."""
    return triangles.triangles_set_lookup(
        spark, _export_edge_files(spark, data_dir), on_error="drop"
    )


STRICT_RUNS_SQL = f"""
WITH {LATER_FOLLOWS},
inputs AS (
    SELECT 'ranking' AS job, count(*) AS line_count,
           count(*) FILTER (from_page IS NULL OR to_page IS NULL) AS unreadable_lines, 10 AS folders
    FROM page_links
    UNION ALL
    SELECT 'triangles', count(*), count(*) FILTER (src IS NULL OR dst IS NULL), 2 FROM parsed)
SELECT job, line_count, unreadable_lines, unreadable_lines > 0 AS failed, if(failed, 0, folders) AS outputs
FROM inputs"""


def unreadable_line_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking and two-stage triangle jobs on unfiltered files in fail-fast mode and report the outcomes."""

    def run_job(name: str, input_path: str, job: Callable[[str], DataFrame]) -> tuple:
        output = Folder(spark, output_folder(spark))
        failed = False
        try:
            job(output.path)
        except PySparkException as error:
            if MALFORMED_LINE_MESSAGE not in str(error):
                raise
            failed = True
        line_count = read_lines(spark, input_path).count()
        valid_count = read_edges(spark, input_path, "drop").count()
        return (
            name,
            line_count,
            line_count - valid_count,
            failed,
            len(output.complete_children()),
        )

    rank_input_path = export_rank_input(spark, data_dir)
    edges_path = _export_edge_files(spark, data_dir)
    rows = [
        run_job(
            "ranking",
            f"{rank_input_path}/{LINK_FILE}",
            lambda output: rank_from_files(spark, rank_input_path, f"{output}/ranks"),
        ),
        run_job(
            "triangles",
            edges_path,
            lambda output: triangles.triangles_two_stage(spark, edges_path, output),
        ),
    ]
    schema = "job string, line_count bigint, unreadable_lines bigint, failed boolean, outputs int"
    return create_dataframe(spark, rows, schema)


LINE_OUTCOMES_SQL = f"""
WITH {LATER_FOLLOWS}
SELECT line_no, if(p.dst IS NULL, NULL, p.src) AS src, if(p.src IS NULL, NULL, p.dst) AS dst,
       CASE WHEN line_text = '' THEN 'empty' WHEN line_text NOT LIKE '%,%' THEN 'one_field'
            WHEN p.src IS NULL THEN 'bad_follower' WHEN p.dst IS NULL THEN 'bad_user' END AS reject_reason
FROM parsed p"""


def edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into an edge table, quarantine malformed ones, and return each line's outcome."""
    loader = EdgeLoader(spark, output_folder(spark))
    loader.load(tables.edge_lines(spark, data_dir), delivery="later-crawl")
    return loader.outcomes()


LINE_FINDINGS_SQL = f"""
WITH {LATER_FOLLOWS},
findings AS (
    SELECT line_no,
           CASE WHEN line_text = '' THEN 'empty'
                WHEN line_text NOT LIKE '%,%' THEN 'one_field'
                WHEN src IS NULL OR dst IS NULL THEN 'bad_id'
                WHEN line_text LIKE '%,%,%' THEN 'extra_fields'
                WHEN line_text <> src || ',' || dst THEN 'odd_spelling'
                WHEN src = dst THEN 'self_follow'
                WHEN line_no > min(line_no) OVER (PARTITION BY src, dst) THEN 'repeat'
                ELSE 'clean' END AS finding
    FROM parsed)
SELECT finding, count(*) AS line_count, min(line_no) AS first_line_no,
       finding IN ('empty', 'one_field', 'bad_id') AS fatal
FROM findings GROUP BY finding"""


def edge_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict load of the raw lines and return the audit report, even if validation fails."""
    loader = EdgeLoader(spark, output_folder(spark))
    try:
        loader.load_strictly(tables.edge_lines(spark, data_dir), delivery="later-crawl")
    except ValidationError as error:
        logger.warning("%s", error)
    return loader.report.read()


def _export_edge_files(spark: SparkSession, data_dir: str) -> str:
    return export_lines(tables.edge_lines(spark, data_dir))

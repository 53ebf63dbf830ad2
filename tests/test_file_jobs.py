"""End-to-end tests for file jobs: CLI arguments, output files, messages and restarts."""

from __future__ import annotations

import csv
import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from edgeloom.cli import main
from edgeloom.jobs import triangles
from edgeloom.sources.edge_files import (
    RANK_SCHEMA,
    read_edges,
    read_edges_csv,
    read_ranks,
    write_ranks,
)
from edgeloom.sources.literals import create_dataframe
from tests.support import (
    read_data_files,
    collect_as_dict,
    list_scratch_entries,
    write_text_folder,
    collect_sorted_tuples,
    read_output_lines,
)

# A cycle with one edge repeated four times, plus a self-follow adjacent to a mutual follow.
MIXED_EDGE_LINES = ["1,2"] * 4 + ["2,3", "3,1", "4,4", "4,5", "5,4"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given lines and writes to ``tmp_path / "out"``."""

    def run_job(job: str, lines: list[str], *options: str) -> int:
        return main(
            [
                job,
                write_text_folder(tmp_path / "in", lines),
                str(tmp_path / "out"),
                *options,
            ]
        )

    return run_job


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["follower-count-tsv", "in"],
        ["last-word-count", "a", "b", "c"],
        ["triangles-no-return"],
        ["rank-chains", "x"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert "usage:" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job",
    [
        "follower-count-tsv",
        "follower-count-tuples",
        "follower-count-csv",
        "last-word-count",
        "path-count",
    ],
)
def test_rejects_existing_output_folder_without_modifying_it(run, tmp_path, job):
    write_text_folder(tmp_path / "out", ["kept"])
    assert run(job, MIXED_EDGE_LINES) == 1
    assert read_output_lines(tmp_path / "out") == ["kept"]


def test_tsv_counts_are_sorted_lexicographically(run, tmp_path):
    run("follower-count-tsv", ["1,1000004", "2,10000039", "3,é", '4,"9"', "5,9,6,9"])
    assert read_data_files(tmp_path / "out") == [
        ['"9"\t1', "10000039\t1", "1000004\t1", "9\t2", "é\t1"]
    ]


def test_tuples_are_not_escaped(run, tmp_path):
    run("last-word-count", ["a b,", "b, ", "", " "])
    assert read_output_lines(tmp_path / "out") == ["(,1)", "(b,,2)"]


def test_csv_output_is_single_standard_csv_file(run, tmp_path):
    run("follower-count-csv", ["1, 2 ", '1,"3"', "", "1,a\\", "1,NULL", "2,NULL"])
    [lines] = read_data_files(tmp_path / "out")
    assert dict(csv.reader(lines)) == {
        " 2 ": "1",
        '"3"': "1",
        "": "1",
        "a\\": "1",
        "NULL": "2",
    }


def test_path_count_writes_single_total_line(run, tmp_path):
    assert run("path-count", [*MIXED_EDGE_LINES, "header"], "--on-error", "drop") == 0
    assert read_output_lines(tmp_path / "out") == ["Total\t14"]


def test_malformed_line_fails_job_by_default(run, tmp_path):
    with pytest.raises(PySparkException, match="Unreadable edge line: 1,x"):
        run("path-count", [*MIXED_EDGE_LINES, "1,x"])
    assert read_output_lines(tmp_path / "out") == []


@pytest.mark.parametrize(
    "command",
    [
        "triangles-two-stage {links} {out}",
        "triangles-closed-walks {links}",
        "rank-files {folder} {out}/ranks --iterations 1",
        "rank-resumably {links} {out} --iterations 1",
        "rank-strictly {folder} {out}",
        "create-table edges {links} {out}",
    ],
)
def test_malformed_edge_fails_job_unless_on_error_is_drop(spark, tmp_path, command):
    edges_dir = write_text_folder(tmp_path / "in" / "edges.txt", ["1,2", "2,1", "2;1"])
    write_text_folder(tmp_path / "in" / "pagerank.txt", ["1,0.5", "2,0.5"])
    arguments = command.format(
        links=edges_dir, folder=tmp_path / "in", out=tmp_path / "out"
    ).split()
    with pytest.raises(PySparkException, match="Unreadable edge line: 2;1"):
        main(arguments)
    assert not list(tmp_path.glob("out/**/_SUCCESS"))
    assert main([*arguments, "--on-error", "drop"]) == 0


def test_rejects_output_path_with_glob_characters(spark, tmp_path):
    assert (
        main(
            [
                "follower-count-tsv",
                write_text_folder(tmp_path / "in", MIXED_EDGE_LINES),
                str(tmp_path / "out[1]"),
            ]
        )
        == 1
    )
    assert not (tmp_path / "out[1]").exists()


def test_id_cap_does_not_mask_malformed_lines(spark, tmp_path):
    with pytest.raises(PySparkException, match="Unreadable edge line"):
        triangles.triangles_no_return(
            spark,
            write_text_folder(tmp_path / "in", [*MIXED_EDGE_LINES, "900,x"]),
            max_id=10,
        )


def test_text_and_csv_readers_differ_only_in_quote_handling(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    malformed_lines = [" 7,8", "7,8 ", "9,٢", "9,1.0", "9", "", "\x003\x00,4", "«3«,4"]
    input_dir = write_text_folder(
        tmp_path / "in", ["+1,002", "3,4,x", '"5","6"', *malformed_lines]
    )
    assert collect_sorted_tuples(read_edges(spark, input_dir, on_error="drop")) == [
        (1, 2),
        (3, 4),
    ]
    assert collect_sorted_tuples(read_edges_csv(spark, input_dir, on_error="drop")) == [
        (1, 2),
        (3, 4),
        (5, 6),
    ]


def test_triangle_totals_are_printed_or_logged(spark, tmp_path, capsys, caplog):
    input_dir = write_text_folder(tmp_path / "in", MIXED_EDGE_LINES)
    main(["triangles-closed-walks", input_dir])
    main(["triangles-no-return", input_dir, "--max-id", "3"])
    main(["triangles-set-lookup", input_dir])
    assert capsys.readouterr().out == "Triangle: 5\nTriangle: 0\n"
    assert "Triangle: 3" in caplog.messages


def test_corrupt_file_fails_job_despite_ignore_corrupt_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    input_dir = write_text_folder(tmp_path / "in", MIXED_EDGE_LINES)
    (tmp_path / "in" / "cut-short.gz").write_bytes(gzip.compress(b"1,2\n" * 1000)[:-12])
    with pytest.raises((PySparkException, Py4JJavaError), match="cut-short"):
        triangles.triangles_set_lookup(session, input_dir, on_error="drop")


def test_two_stage_job_writes_closing_edges_and_total(run, tmp_path):
    run("triangles-two-stage", MIXED_EDGE_LINES)
    assert read_output_lines(tmp_path / "out" / "temp") == [
        "1,2",
        *["2,3"] * 4,
        *["3,1"] * 4,
        "4,5",
        "5,4",
    ]
    assert read_output_lines(tmp_path / "out" / "final") == ["Total,4"]


@pytest.mark.parametrize(("complete", "expected"), [(True, (3, 1)), (False, (11, 4))])
def test_first_stage_is_reused_only_when_complete(spark, tmp_path, complete, expected):
    write_text_folder(tmp_path / "out" / "temp", ["2,3"] * 3)
    if complete:
        (tmp_path / "out" / "temp" / "_SUCCESS").touch()
    result_df = triangles.triangles_two_stage(
        spark,
        write_text_folder(tmp_path / "in", MIXED_EDGE_LINES),
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(result_df) == [expected]


def test_rejects_stage_output_from_different_id_cap_or_input(spark, tmp_path):
    input_dir = write_text_folder(tmp_path / "in", MIXED_EDGE_LINES)
    output_dir = str(tmp_path / "out")
    assert main(["triangles-two-stage", input_dir, output_dir, "--max-id", "4"]) == 0
    assert main(["triangles-two-stage", input_dir, output_dir]) == 1
    other_input_dir = write_text_folder(
        tmp_path / "other", ["2,1", *MIXED_EDGE_LINES[1:]]
    )
    assert (
        main(["triangles-two-stage", other_input_dir, output_dir, "--max-id", "4"]) == 1
    )
    assert (
        main(
            [
                "triangles-two-stage",
                write_text_folder(tmp_path / "reordered", MIXED_EDGE_LINES[::-1]),
                output_dir,
                "--max-id",
                "4",
            ]
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out" / "final") == ["Total,4"]


def test_triangle_jobs_clean_up_scratch_files(spark, tmp_path):
    input_dir = write_text_folder(tmp_path / "in", MIXED_EDGE_LINES)
    entries_before = list_scratch_entries(spark)
    triangles.triangles_no_return(spark, input_dir)
    triangles.triangles_two_stage(spark, input_dir, str(tmp_path / "out"))
    assert list_scratch_entries(spark) == entries_before


def test_rank_files_round_trip_without_precision_loss(spark, tmp_path):
    ranks = [(1, 1e-6), (2, 0.1 + 0.2), (3, 5e-324), (4, 1 / 3e9)]
    write_ranks(create_dataframe(spark, ranks, RANK_SCHEMA), str(tmp_path / "ranks"))
    assert read_output_lines(tmp_path / "ranks")[0] == "1,1.0E-6"
    assert collect_sorted_tuples(read_ranks(spark, str(tmp_path / "ranks"))) == ranks


def test_saved_iteration_can_initialize_new_run(spark, tmp_path, caplog):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    main(["chain-files", "2", str(first_dir)])
    main(["rank-files", str(first_dir), str(tmp_path / "a"), "--iterations", "2"])
    assert read_output_lines(tmp_path / "a1") == [
        "1,0.125",
        "2,0.375",
        "3,0.125",
        "4,0.375",
    ]
    assert [
        message.split()[-1] for message in caplog.messages if "dangling mass" in message
    ] == ["0.5", "0.75"]

    write_text_folder(
        second_dir / "edges.txt", read_output_lines(first_dir / "edges.txt")
    )
    write_text_folder(second_dir / "pagerank.txt", read_output_lines(tmp_path / "a1"))
    main(["rank-files", str(second_dir), str(tmp_path / "b"), "--iterations", "1"])
    assert read_output_lines(tmp_path / "b1") == read_output_lines(tmp_path / "a2")


def test_chain_ranking_prints_both_reports(spark, capsys):
    main(["rank-chains", "3", "--iterations", "1"])
    top_ranks_report, first_pages_report = capsys.readouterr().out.strip().split("\n\n")
    assert top_ranks_report.count("0.142592592592") == 3
    assert (
        "0.333333333333" in first_pages_report
        and "0.048148148148" in first_pages_report
    )


def test_cli_runs_query_by_name(spark, awkward_dir, tmp_path):
    main(
        ["query", "follower_count", awkward_dir, "--output-dir", str(tmp_path / "out")]
    )
    assert (
        collect_as_dict(spark.read.parquet(str(tmp_path / "out")), "id", "followers")[
            102
        ]
        == 1
    )

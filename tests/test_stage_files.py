"""Tests for the storage footprint of the two-stage triangle job."""

from __future__ import annotations

import gzip

from edgeloom.jobs import triangles
from tests.support import count_shuffled_rows, write_text_folder, collect_sorted_tuples


def test_large_closing_edge_output_is_compressed_and_shuffled_as_arrays(
    small_tasks, tmp_path, monkeypatch
):
    monkeypatch.setattr(triangles, "COMPRESS_FROM_EDGES", 100)
    layers = [range(start, start + 12) for start in (0, 12, 24)]
    edges = [
        f"{src},{dst}" for i in range(3) for src in layers[i - 1] for dst in layers[i]
    ]
    io_dirs = (write_text_folder(tmp_path / "in", edges), str(tmp_path / "out"))
    path_count = 3 * 12**3
    assert collect_sorted_tuples(
        triangles.triangles_two_stage(small_tasks, *io_dirs)
    ) == [(path_count, 12**3)]
    part_files = (tmp_path / "out" / "temp").glob("part-*")
    assert (
        sum(gzip.decompress(part.read_bytes()).count(b"\n") for part in part_files)
        == path_count
    )
    assert count_shuffled_rows(
        small_tasks, lambda: triangles.triangles_two_stage(small_tasks, *io_dirs)
    ) < 2 * len(edges)

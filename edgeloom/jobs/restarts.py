"""Validation that a job resumes only from output written with the same input and settings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.jobs.errors import RunMismatchError
from edgeloom.sources.filesystem import Folder

RUN_MARKER = "_run"


def register_or_validate_run(
    folder: Folder, edges: DataFrame, **settings: float | None
) -> None:
    """Record a run's input and settings in a marker file name, or raise if the folder has a different marker.

    The input is identified by a checksum of its edges, so row order and file layout do not matter.
    """
    edge_count, checksum = edges.selectExpr(
        "count(*)", "sum(CAST(xxhash64(src, dst) AS decimal(20, 0)))"
    ).first()
    run_metadata = {**settings, "edges": edge_count, "checksum": checksum}
    marker = ",".join(
        [RUN_MARKER, *(f"{name}={value}" for name, value in run_metadata.items())]
    )
    existing = folder.children(f"{RUN_MARKER}*")
    if not existing:
        (folder / marker).touch()
    elif existing != [marker]:
        raise RunMismatchError(
            f"{folder.path} belongs to another run: it has {existing[0]}, but this is {marker}"
        )

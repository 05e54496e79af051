"""Write-ahead copies for crash-safe partition overwrites.

Spark deletes a partition's old files before moving the new ones in, so a job killed between the two
steps loses the partition. An approved write-ahead copy lets the next job redo the overwrite.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

from quotelake.storage import files

_APPROVED_MARKER = "_APPROVED"
_FINISHED_MARKER = "_FINISHED"


def mark_approved(spark: SparkSession, copy_dir: str) -> None:
    """Mark a copy as approved. It must then be applied, either by this job or by the next."""
    files.touch(spark, f"{copy_dir}/{_APPROVED_MARKER}")


def discard_copy(folder: files.ManagedFolder) -> None:
    """Delete this job's copy. The marker is deleted first so a partial copy never appears pending."""
    folder.remove(_APPROVED_MARKER)
    folder.remove()


def iter_pending_copies(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield approved copies left by interrupted jobs, marking each finished when iteration resumes.

    The copies belong to another run, so they are marked rather than deleted.
    """
    for copy_dir in files.list_folders_containing(spark, parent, _APPROVED_MARKER):
        if not files.path_exists(spark, f"{copy_dir}/{_FINISHED_MARKER}"):
            yield copy_dir
            files.touch(spark, f"{copy_dir}/{_FINISHED_MARKER}")

"""Ingest pages from files in a landing folder instead of fetching them.

Landing files are JSON Lines of ``{"fetch_id": ..., "document": ...}``, where the document is the
raw body of one response. Unlike one file per page, this layout is cheap to list and easy to split.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions import named_columns
from quotelake.ingest.responses import classify_responses

LANDING_SCHEMA = "fetch_id bigint, document string, unreadable_line string"


class IngestResult(NamedTuple):
    """All documents ingested so far: valid pages, and quarantined documents with their outcome."""

    pages: DataFrame
    quarantine: DataFrame


def ingest_landing_folder(
    spark: SparkSession, landing_dir: str, target_dir: str
) -> IngestResult:
    """Incrementally ingest new landing files into the pages and quarantine partitions under ``target_dir``.

    Both partitions are written in one pass without a shuffle and committed together with the list
    of processed files, so rerunning, even after a crash, does not duplicate documents. Corrupt
    lines are quarantined verbatim.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option(
        "columnNameOfCorruptRecord", "unreadable_line"
    )
    classified_responses = classify_responses(
        reader.json(landing_dir).select(
            "*", *named_columns(http_status="200", body="document")
        )
    )
    documents = classified_responses.select(
        "fetch_id",
        "outcome",
        *named_columns(
            page_no="IF(outcome = 'ok', page.page_no, NULL)",
            total_count="IF(outcome = 'ok', page.total_count, NULL)",
            item_count="IF(outcome = 'ok', page.item_count, NULL)",
            document="coalesce(unreadable_line, document)",
            shelf="IF(outcome = 'ok' AND unreadable_line IS NULL, 'pages', 'quarantine')",
        ),
    )
    output_path = f"{target_dir}/documents"
    writer = documents.writeStream.format("parquet").partitionBy("shelf")
    writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=f"{target_dir}/checkpoint"
    ).awaitTermination()
    stored_documents = spark.read.schema(documents.schema).parquet(output_path)
    return IngestResult(
        *(
            stored_documents.filter(f"shelf = '{partition}'").drop("shelf")
            for partition in IngestResult._fields
        )
    )

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm.corpus import read_table
from quotelake.llm.simhash import find_near_duplicates
from quotelake.storage.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import values


def test_pipeline_applies_every_stage(spark, data_root, tmp_path):
    data_dir = str(tmp_path)
    sample_df = read_table(spark, f"{data_root}/sf0.01", "documents")
    # Add synthetic near-duplicates of the longest texts so that every stage has rows to drop.
    near_duplicates_df = sample_df.orderBy(F.desc("n_chars")).limit(10)
    near_duplicates_df = near_duplicates_df.withColumns(
        {"doc_id": F.col("doc_id") + 10**6, "text": F.concat("text", F.lit(" more"))}
    )
    sample_df.union(near_duplicates_df).write.parquet(f"{data_dir}/documents.parquet")
    read_table(spark, f"{data_root}/sf0.01", "labels").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    docs_df, filtered_df, exact_deduped_df, near_deduped_df, mixed_df, encoded_df = (
        stage_dfs
    )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    labels_pdf = read_table(spark, data_dir, "labels").toPandas()
    retention_rates = (
        labels_pdf.doc_id.isin(values(filtered_df, "doc_id"))
        .groupby(labels_pdf.quality)
        .mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99
    assert values(exact_deduped_df, "text") == sorted(set(values(filtered_df, "text")))
    assert values(near_deduped_df, "doc_id") == sorted(
        set(values(find_near_duplicates(exact_deduped_df), "component_id"))
    )
    assert (
        set(values(mixed_df, "doc_id"))
        < set(values(near_deduped_df, "doc_id"))
        < set(values(exact_deduped_df, "doc_id"))
    )
    assert values(encoded_df.where("round_trip"), "doc_id") == values(
        mixed_df, "doc_id"
    )
    assert values(corpus_pipeline.run(spark, data_dir)) == values(encoded_df)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_root, name, stage):
    docs_df = make_edge_case_documents(spark)
    data_dir = f"{data_root}/sf0.001"
    result_df = materialize(stage(spark, docs_df, data_dir), name)
    assert (
        set()
        < set(values(result_df, "doc_id"))
        <= {row[0] for row in make_edge_case_rows()}
    )
    assert stage is corpus_pipeline.encode or result_df.dtypes == docs_df.dtypes
    assert stage(spark, make_documents(spark, []), data_dir).collect() == []

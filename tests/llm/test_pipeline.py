import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    edge_case_rows,
    generate_text,
    read_table_rows,
    create_documents_df,
)
from txnrisk.frames import create_local_df
from txnrisk.llm.identifiers import find_identifiers

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_tables(spark, data_dir, rows, items):
    create_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_df(spark, items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    encoded = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    stage_dfs = [spark.read.parquet(f"{tmp_path}/{name}") for name in STAGE_NAMES[:-1]]
    input_dtypes = spark.read.parquet(f"{medium_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)

    raw = dict(read_table_rows(medium_dir))
    filtered, deduplicated, decontaminated, sanitised = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    assert (
        raw.items() > filtered.items() > deduplicated.items() > decontaminated.items()
    )
    assert len(set(deduplicated.values())) == len(deduplicated) and len(
        decontaminated
    ) > 0.6 * len(raw)
    assert sanitised.keys() == decontaminated.keys() and sanitised != decontaminated
    assert all(
        (sanitised[i] != text) == bool(find_identifiers(text))
        for i, text in decontaminated.items()
    )
    assert not any(map(find_identifiers, sanitised.values()))
    assert stage_dfs[-1].where("n_chars != length(text)").isEmpty()
    digests = {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in sanitised.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == digests


@pytest.mark.parametrize(
    ("rows", "survivors"), [([], []), (edge_case_rows(), [-3, 10, 11, None])]
)
def test_edge_case_and_empty_inputs(spark, tmp_path, rows, survivors):
    write_tables(
        spark,
        tmp_path,
        rows,
        [(1, generate_text("long", 20)), (2, generate_text("last", 20))],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted((row.doc_id for row in result_df.collect()), key=str) == survivors

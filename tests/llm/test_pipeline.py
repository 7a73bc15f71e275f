import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from obsflow.llm.workspace import materialise_table
from tests.llm.corpus import (
    SCHEMA,
    make_documents_df,
    generate_labelled_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import column, collect_dicts

LABELLED_ROWS = list(generate_labelled_rows(200))
GOOD_DOC_IDS = {doc_id for doc_id, _, label in LABELLED_ROWS if label}
BENCHMARK_TEXT = generate_text("item", 30)
INJECTED_ROWS = [
    (300, f"{generate_text(300, 40)}\n{LABELLED_ROWS[1][1]}"),
    (301, LABELLED_ROWS[1][1]),
    (302, generate_text("near", 3000)),
    (303, generate_text("near", 3000) + " with more words"),
    (304, f"{generate_text(304, 20)} {BENCHMARK_TEXT}"),
]
ROWS = [
    (n, text, None, "web", len(text)) for n, text, *_ in LABELLED_ROWS + INJECTED_ROWS
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": pa.table(list(map(list, zip(*ROWS))), schema=SCHEMA),
        "labels": pa.table(
            {"doc_id": range(200), "quality": [row[2] for row in LABELLED_ROWS]}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
    }
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_each_stage_filters_documents_and_pipeline_packs_the_rest(spark, folder):
    docs_df = make_documents_df(spark, ROWS)
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialise_table(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        ids_per_stage.append(column(docs_df, "doc_id"))
    expected_injected_ids = [
        [300, 301, 302, 303, 304],
        [300, 302, 303, 304],
        [300, 302, 304],
        [300, 302],
    ]
    assert ids_per_stage == [
        sorted(GOOD_DOC_IDS) + ids for ids in expected_injected_ids
    ]
    (deduped_doc,) = collect_dicts(docs_df.filter("doc_id = 300"))
    assert (deduped_doc["text"], deduped_doc["n_chars"]) == (
        generate_text(300, 40),
        len(generate_text(300, 40)),
    )
    assert (
        column(corpus_pipeline.run(spark, folder).filter("piece = 0"), "doc_id")
        == ids_per_stage[-1]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()
    result_df = stage(spark, make_documents_df(spark, edge_case_rows()), folder)
    doc_ids = column(
        result_df.filter("piece = 0") if "piece" in result_df.columns else result_df,
        "doc_id",
    )
    if name == "simhash_near_dedup":
        assert doc_ids == [None, -5, 900, 903, 904, 905, 906, 907, 908, 908]
    else:
        assert doc_ids == column(make_documents_df(spark, edge_case_rows()), "doc_id")

"""End-to-end pipeline tests on a corpus that exercises all five stages."""

from pyspark.sql import functions as F

from coldstore.llm.storage import materialize_parquet
from corpus_pipeline import STAGES, run
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

FOOTER = generate_text(100, 12)
PASSAGE = generate_text(101, 70)


def write_tables(spark, data_dir, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows)).withColumns(
        {"lang": F.lit("xx"), "n_chars": F.length("text").cast("long")}
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.filter("doc_id BETWEEN 10 AND 49").select(
        "doc_id", F.lit(1).alias("quality")
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    dirty_texts = {
        # Intentionally corrupted text.
        50: "QX$$ ZZ## 0101 " * 9,
        **{n: f"{generate_text(n, 40)}\n{FOOTER}" for n in (51, 52, 53)},
        54: f"{generate_text(10, 100)} lolo",
        55: f"{PASSAGE} {generate_text(55, 80)}",
        56: f"{generate_text(56, 80)} {PASSAGE}",
    }
    clean_texts = {n: generate_text(n, 100) for n in range(10, 50)}
    docs = write_tables(
        spark, tmp_path, [*EDGE_CASE_ROWS, *clean_texts.items(), *dirty_texts.items()]
    )
    input_dtypes = docs.dtypes
    for _, stage in STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_dtypes

    output_rows = docs.collect()
    deduped_texts = {
        51: generate_text(51, 40),
        52: generate_text(52, 40),
        53: dirty_texts[53],
        55: dirty_texts[55],
    }
    expected = clean_texts | deduped_texts | {56: generate_text(56, 80)}
    assert {
        row.doc_id: row.text for row in output_rows if (row.doc_id or 0) >= 10
    } == expected
    assert all(
        row.n_chars == len(row.text) and row.n_words == "mine" for row in output_rows
    )
    chunks = STAGES[-1][1](spark, docs, str(tmp_path))
    assert chunks.filter("piece = 0").count() == len(output_rows)


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).collect() == []

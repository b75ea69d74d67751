"""Tests for line deduplication against the reference SQL and on edge cases."""

from coldstore.llm.lines import drop_repeated_lines, line_dedup
from coldstore.statements import statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.rows import (
    EDGE_CASE_ROWS,
    DUPLICATE_TEXT,
    create_documents_df,
    with_conflicting_columns,
    write_documents,
)

COPYRIGHT_NOTICE = "All rights are reserved by É"


def test_matches_reference_sql_on_sample_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = line_dedup(spark, data_dir)
    assert "Python" not in result._jdf.queryExecution().toString()
    assert_matches_sql(result, statement("line_dedup"), data_dir)


def test_case_folding_trimming_and_min_length_boundary(spark, tmp_path, no_broadcasts):
    short_line, min_length_line = "é" * 19, "é" * 20
    texts = [
        f"{COPYRIGHT_NOTICE}\nown\n{COPYRIGHT_NOTICE}\n",
        f"\t {COPYRIGHT_NOTICE.upper()}\x0b\r\n{short_line}\n{min_length_line}",
        f"{COPYRIGHT_NOTICE.lower()}\n {short_line} \n{min_length_line}\n\xa0{COPYRIGHT_NOTICE}",
        f"{COPYRIGHT_NOTICE}\n{short_line}\n{min_length_line}\n{COPYRIGHT_NOTICE}",
        None,
        "",
        "\n\n",
    ]
    data_dir = write_documents(tmp_path, texts)
    result = line_dedup(spark, data_dir)
    assert [row.n_dropped for row in sorted(result.collect())] == [2, 2, 1, 0, 0, 0, 0]
    assert_matches_sql(result, statement("line_dedup"), data_dir)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    many_lines = "\n".join([COPYRIGHT_NOTICE, "own"] * 50_000)
    rows = [
        *EDGE_CASE_ROWS,
        (7, DUPLICATE_TEXT),
        (8, many_lines),
        (8, f"x\n{COPYRIGHT_NOTICE}"),
        (9, COPYRIGHT_NOTICE),
        (10, COPYRIGHT_NOTICE),
    ]
    cleaned = drop_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    deduped_rows = [
        (8, "\n".join(["own"] * 50_000)),
        (8, "x"),
        (9, ""),
        (10, COPYRIGHT_NOTICE),
    ]
    assert_same_rows(
        cleaned.select("doc_id", "text").collect(),
        [*EDGE_CASE_ROWS, (7, DUPLICATE_TEXT), *deduped_rows],
    )
    assert cleaned.filter("doc_id = 1").select("n_lines", "dropped").first() == (
        1,
        "mine",
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []

"""End-to-end pipeline tests on documents with injected data quality issues. The password is a dummy value."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text, add_conflicting_columns


def test_stages_filter_deduplicate_redact_and_pack_in_order(spark, tmp_path):
    clean_texts = [generate_text(n, 200) for n in range(10)] + [
        generate_text(n, 200, ("ño", "ül", "é")) for n in range(10)
    ]
    clean_texts.append(generate_text(99, 30_000))
    text_with_secret = (
        f"{generate_text(50, 100)} password=hunter22 {generate_text(51, 100)}"
    )
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        f"{clean_texts[1]} with a new end",
        None,
        "",
        "404 - 500",
        clean_texts[2],
    ]
    ids = [*range(len(texts) - 1), 2]
    langs = ["aa"] * 10 + ["bb"] * 10 + [None] * (len(texts) - 20)
    docs_df = make_documents(spark, texts, ids, lang=langs, source=[None] * len(texts))
    docs_df = add_conflicting_columns(
        docs_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "score",
        "spans",
        "length",
    )

    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    _, filtered_df, deduplicated_df, redacted_df, packed_df = results

    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == docs_df.dtypes
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(24), 2]
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(22))
    expected = [*clean_texts, text_with_secret.replace("password=hunter22", "[SECRET]")]
    assert redacted_df.orderBy("doc_id").select("text", "n_chars").collect() == [
        (text, len(text)) for text in expected
    ]
    assert sorted(row.doc_id for row in packed_df.where("piece = 0").collect()) == list(
        range(22)
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    make_documents(spark, [], lang=[]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns

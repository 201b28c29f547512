"""Queries that run each operator with production settings on a full table from a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigwatch.llm import (
    byte_bpe,
    cross_polytope,
    jaccard,
    language,
    packing,
    pii,
    pii_candidates,
    pii_examples,
    secret_scan,
    spans,
    token_counts,
    top_k,
    url_filter,
)
from sigwatch.llm.url_filter import Rule
from sigwatch.operators.lookup import join_lookup
from sigwatch.sources.tables import read_table

UNIGRAM_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SEARCH_QUERY_FILTER = "vec_id % 100 = 0"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's pre-token count, token count and segmentation log-probability."""
    pieces = token_counts.load_sentencepiece_vocab(
        get_tokenizer_path(UNIGRAM_MODEL_FILE, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    counts_df = token_counts.count_tokens(
        docs, token_counts.UnigramModel.from_pieces(pieces)
    )
    return counts_df.select("doc_id", "n_pretokens", "n_tokens", "log_prob")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(
        get_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum in place of its token ids."""
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    )
    packed_df = packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return the layout."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.find_similarity_components(
        docs, jaccard.SimilarityConfig(words=3, percent=90)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents, selected by id hash, is held out from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.train(docs.where(~F.col("held_out")))
    return language.detect_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-pattern matches, and a list of all spans."""
    return _build_span_report(
        secret_scan.scan(read_table(spark, data_dir, "documents")),
        "spans",
        secret_scan.BASE_KINDS,
    )


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of high-confidence matches, and a list of all spans."""
    scanned_df = pii.scan(
        read_table(spark, data_dir, "documents"),
        pii.train(pii_examples.generate_examples(spark)),
    )
    return _build_span_report(scanned_df, "base_spans", pii_candidates.BASE_KINDS)


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed using ``URL_RULES``, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's outcome: good if it is labelled
    high-quality and non-toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AND toxic = 0 AS good"
    )
    doc_id = F.regexp_extract(
        url_filter.extract_path("url"), r"/([0-9]+)(?:\.html?|/)?\z", 1
    ).try_cast("long")
    pages_with_doc_id = pages.withColumn("doc_id", doc_id).where("doc_id IS NOT NULL")
    outcomes = join_lookup(
        pages_with_doc_id, labels, ["doc_id"], "inner", spread_by="page_id"
    )
    classified_df = url_filter.classify_urls(
        pages, url_filter.fit_reputation(outcomes), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "good_share", "good_share_bound"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten approximate nearest neighbours for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return cross_polytope.search(
        cross_polytope.build_index(embeddings), embeddings.where(SEARCH_QUERY_FILTER)
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest integer inner products for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k.search(embeddings, embeddings.where(SEARCH_QUERY_FILTER))


def _build_span_report(
    scanned_df: DataFrame, base_spans_col: str, kinds: Sequence[str]
) -> DataFrame:
    base_spans = F.filter(base_spans_col, lambda span: span["kind"].isin(*kinds))
    return scanned_df.select(
        "doc_id",
        *(
            spans.count_by_kind(F.col(base_spans_col), kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )

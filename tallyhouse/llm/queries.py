"""Queries that run each corpus operator on a full table in a source directory and return auditable results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    mixing,
    neighbours,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from tallyhouse.llm.embedding_dedup import link_similar_embeddings
from tallyhouse.llm.frames import repartition_if_small
from tallyhouse.llm.jaccard_join import link_similar_texts
from tallyhouse.llm.url_filter import ALLOW, BLOCK, Rule
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.sinks.scratch import Scratch

URL_RULES = (
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
)

TOKENIZER = "byte_bpe_multi_50k"

SOURCE_WEIGHTS = (5, 2, 1)
"""Weights assigned round-robin to the sources, sorted by name."""

NEIGHBOURS = 20
QUERY_STRIDE = 20


def table_path(source_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``source_dir``."""
    return f"{source_dir}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(source_dir, name))


def standard_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken"
        )
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels in the training split."""
    return read_table(spark, source_dir, "labels").filter(~is_held_out())


def word_sizes(documents: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words, materialised so text is read only once."""
    sizes = repartition_if_small(documents).select(
        "doc_id", "source", mixing.word_count("text").alias("size")
    )
    return Scratch(documents.sparkSession, "sizes").keep(sizes)


def source_weights(sizes: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``SOURCE_WEIGHTS``, in code point order with nulls last."""
    sources = sizes.select(
        F.col("source").isNull().alias("is_unnamed"), "source"
    ).distinct()
    numbered = add_row_numbers(sources, ["is_unnamed", "source"], "place", first=0)
    weight_idx = (F.col("place") % len(SOURCE_WEIGHTS)).cast("int")
    return numbered.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_idx].alias("weight")
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by its host's trust and distrust scores."""
    pages = read_table(spark, source_dir, "pages")
    host_scores = url_filter.propagate_trust(
        url_filter.build_host_edges(pages),
        url_filter.compute_host_seeds(pages, URL_RULES),
    )
    return url_filter.classify_urls(
        pages.select("page_id", "url"), URL_RULES, host_scores
    ).drop("url")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.fit_toxicity(documents, training_labels(spark, source_dir)).score(
        documents
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    vocabulary = standard_vocabulary()
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive in the checkpoint directory and read back each record's metadata."""
    archive_dir = Scratch(spark, "archive").path
    warc.write_archives(read_table(spark, source_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans.

    A known pattern's span is its full match, so an assignment's span runs from its key to the end of its value.
    """
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        repartition_if_small(read_table(spark, source_dir, "documents")),
        whole_matches=True,
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes = word_sizes(read_table(spark, source_dir, "documents"))
    plan = mixing.plan_mix(sizes, source_weights(sizes))
    # Union in the original rows so that documents dropped by sampling are still reported.
    is_copy = F.col("copy").isNotNull()
    sampled_sizes = (
        mixing.resample_documents(sizes, plan)
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy(*sizes.columns)
        .agg(F.count_if(is_copy).alias("copies"), F.count_if(~is_copy).alias("rows"))
        .selectExpr(
            *sizes.columns,
            "size * (copies DIV rows) AS taken",
            "explode(sequence(1, rows))",
        )
    )
    with_plan = mixing.join_mix_plan(sampled_sizes, plan)
    return with_plan.select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        "document.taken",
        "rate",
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is a multiple of ``QUERY_STRIDE``."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95), cluster and keep flag."""
    return link_similar_embeddings(read_table(spark, source_dir, "embeddings"))


def text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate links (word 5-gram Jaccard similarity >= 0.8), cluster and keep flag."""
    return link_similar_texts(
        read_table(spark, source_dir, "documents")
    ).withColumnRenamed("component_id", "class_id")

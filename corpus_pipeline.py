"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, secret redaction, mixing and tokenization.

Each stage takes the session, the previous stage's output and the source directory. All stages except the last
preserve their input columns. When run as a script, the pipeline persists every stage and is resumable.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, jaccard_join, mixing, queries, secret_scan, toxicity
from tallyhouse.llm.staged_build import build_in_stages
from tallyhouse.session import build_session
from tallyhouse.sinks.scratch import Scratch, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop documents it flags as toxic. Null text counts as empty."""
    model = toxicity.fit_toxicity(docs, queries.training_labels(spark, sf_dir))
    scored = model.score(docs.select(F.struct("*").alias("document"), "text"))
    return scored.filter(F.col("score") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows with blank text or a null id are all kept."""
    return jaccard_join.deduplicate_documents(
        docs, jaccard_join.link_similar_texts(docs)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    scanned = secret_scan.scan_secrets(
        docs.select(F.struct("*").alias("document"), "text")
    )
    redacted = scanned.withColumn(
        "text", secret_scan.redact_text(F.col("text"), F.col("secrets"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return redacted.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words. Copies keep their id."""
    sizes = queries.word_sizes(docs)
    plan = mixing.plan_mix(sizes, queries.source_weights(sizes))
    return mixing.resample_documents(
        docs.select(F.struct("*").alias("row"), "doc_id", "source"), plan
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    return bpe.encode(docs, queries.standard_vocabulary()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under the checkpoint directory and read back, so executor loss
    only recomputes the current stage. That output is deleted once the next stage has been written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = Scratch(spark, name)
        with scratch_scope():
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Build a corpus in the output directory, or resume a partial build, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of every stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, result in build_in_stages(
        spark, STAGES, args.source, args.output, ["labels"]
    ).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()

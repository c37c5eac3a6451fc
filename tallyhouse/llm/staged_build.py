"""Run a resumable corpus pipeline, checkpointing each stage's output to a directory."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.queries import read_table, table_path
from tallyhouse.sinks import files
from tallyhouse.sinks.scratch import scratch_scope

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
"""A stage name and a transform that takes the session, the previous stage's output and the source directory."""

_BUILD_CONFIG_FILE = "recipe.json"


def build_in_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    source_dir: str,
    output_dir: str,
    side_tables: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Run the stages on the source documents, write each result to ``output_dir``, and return the results by name.

    Output is renamed to its final path, such as ``1-toxicity``, only once complete, and completed stages are
    skipped on rerun. To avoid mixing stale and new results, ``FileExistsError`` is raised if the directory was
    initialized with different stage names, or different input files for the documents or ``side_tables``.
    """
    input_hashes = {
        table: _hash_file_metadata(spark, table_path(source_dir, table))
        for table in ("documents", *side_tables)
    }
    build_config = json.dumps(
        {"stages": [name for name, _ in stages], "inputs": input_hashes}, sort_keys=True
    )
    if not files.list_names(spark, output_dir):
        files.create_whole(spark, output_dir, _BUILD_CONFIG_FILE, build_config)
    elif (
        not files.exists(spark, f"{output_dir}/{_BUILD_CONFIG_FILE}")
        or files.read_text(spark, f"{output_dir}/{_BUILD_CONFIG_FILE}") != build_config
    ):
        raise FileExistsError(
            f"{output_dir} holds something else than a build of these stages from these files"
        )

    docs = read_table(spark, source_dir, "documents")
    results = {}
    for stage_number, (name, transform) in enumerate(stages, 1):
        output_path = f"{output_dir}/{stage_number}-{name}"
        if not files.exists(spark, output_path):
            staging_dir = files.UniqueFolder(spark, output_dir, f"_{name}")
            try:
                with scratch_scope():
                    transform(spark, docs, source_dir).write.parquet(staging_dir.path)
                files.rename(spark, staging_dir.path, output_path)
            finally:
                staging_dir.discard()
        docs = results[name] = spark.read.parquet(output_path)
    return results


def _hash_file_metadata(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading their contents."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]

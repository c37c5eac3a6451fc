from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.llm.staged_build import build_in_stages
from tests.llm.support import texts
from tests.support import get_file_mtimes, rows


def drop_blank(spark, docs, source_dir):
    return docs.filter("text != ''")


def shout(spark, docs, source_dir):
    return docs.withColumn("text", F.upper("text"))


def crash(spark, docs, source_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") > 0, F.raise_error("power cut")).otherwise(
            F.col("text")
        ),
    )


STAGES = [("filter", drop_blank), ("case", shout)]


@pytest.fixture
def source_dir(spark, tmp_path):
    texts(spark, ["a", "", None, "b"]).write.parquet(
        str(tmp_path / "source/documents.parquet")
    )
    return str(tmp_path / "source")


def test_failed_build_resumes_after_last_completed_stage(spark, source_dir, tmp_path):
    output_dir = tmp_path / "corpus"
    with pytest.raises(PySparkException, match="power cut"):
        build_in_stages(
            spark, [STAGES[0], ("case", crash)], source_dir, str(output_dir)
        )
    assert [path.name for path in output_dir.iterdir() if path.is_dir()] == ["1-filter"]

    mtimes_before = get_file_mtimes(str(output_dir))
    results = build_in_stages(spark, STAGES, source_dir, str(output_dir))
    assert rows(results["filter"]) == [(0, "a"), (3, "b")] and rows(
        results["case"]
    ) == [(0, "A"), (3, "B")]
    assert mtimes_before.items() < get_file_mtimes(str(output_dir)).items()


def test_rejects_output_dir_built_from_different_stages_or_inputs(
    spark, source_dir, tmp_path
):
    output_dir = str(tmp_path / "corpus")
    build_in_stages(spark, STAGES, source_dir, output_dir)
    for stages, target_dir in ((STAGES[::-1], output_dir), (STAGES, source_dir)):
        with pytest.raises(FileExistsError):
            build_in_stages(spark, stages, source_dir, target_dir)

    texts(spark, ["late"]).write.parquet(
        f"{source_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(FileExistsError):
        build_in_stages(spark, STAGES, source_dir, output_dir)

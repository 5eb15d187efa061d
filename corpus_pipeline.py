"""Turns raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before it kept, as ``(spark, docs, base_dir)``
with the columns of table ``documents``, and returns those it keeps. The last one adds how
often the mix reads each document and where it first does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.common import store
from fraudlens.llm.decontamination import without_benchmarks
from fraudlens.llm.language_id import in_known_language
from fraudlens.llm.near_duplicates import one_per_group
from fraudlens.llm.secret_scan import without_secrets
from fraudlens.llm.source_mixing import mixed_stage
from fraudlens.session import read_table

STAGES = [
    ("language", in_known_language),
    ("near_duplicates", one_per_group),
    ("decontamination", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", mixed_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each of them keeps."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), name)
    return docs

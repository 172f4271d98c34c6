"""The corpus pipeline: from raw documents to a training mix.

Toxic documents go, lines that spread over many sites go, one document of
each near-duplicate group stays, documents with benchmark passages go, and
the rest is mixed to the sources' target weights. Every stage is written as
Parquet below the session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewise.llm.decontamination import without_benchmark_passages
from quotewise.llm.lines import shortened_documents
from quotewise.llm.mixing import in_mix
from quotewise.llm.near_duplicates import without_near_duplicates
from quotewise.llm.toxicity import without_toxic_documents
from quotewise.session import materialize

STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", shortened_documents),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", in_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; returns the mixed documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

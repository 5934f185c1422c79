"""Turn raw documents into token ids for training: filter, deduplicate, redact, mix and tokenise.

Run it as `spark-submit corpus_pipeline.py TABLES OUTPUT`, or call `run`. Every stage takes the session, the output
of the previous stage, and the directory of the input tables. All stages but the last preserve their input
columns. Every stage accepts empty tables, and none requires unique or non-null values.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from foldwise.llm import bpe, jobs
from foldwise.llm.frames import repartition_small_scan
from foldwise.llm.near_duplicates import drop_near_duplicates
from foldwise.llm.quality_rules import keep_quality
from foldwise.llm.secret_scan import fit_significance_levels, mask_secrets
from foldwise.plans.job import Job
from foldwise.runtime import SESSION_SETTINGS, fresh_folder
from foldwise.sources.files import OutputTableManager, signature, write_table


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text`, if the column exists."""
    return docs.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or match none of the corpus languages."""
    return keep_quality(repartition_small_scan(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest doc_id from each group."""
    return drop_near_duplicates(repartition_small_scan(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped, and all other text is unchanged."""
    docs = repartition_small_scan(docs)
    return _refresh_n_chars(mask_secrets(docs, fit_significance_levels(docs)))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a full or partial document in the mix. Documents without words are excluded.

    Rows are written per shard in slot order, so any contiguous range of a file follows the mixture weights.
    """
    return _refresh_n_chars(
        jobs.production_mix(repartition_small_scan(docs)).documents(with_places=False)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trips`, which flags whether the ids decode to the text.

    Null text is treated as empty. Existing columns with these names are overwritten, and any column named
    `decoded` is dropped.
    """
    decoded = bpe.round_trip(
        repartition_small_scan(docs), bpe.Vocabulary.read(jobs.VOCABULARY_FILE)
    )
    exprs = {
        "n_tokens": "bigint(size(token_ids))",
        "round_trips": "decoded = binary(coalesce(text, ''))",
    }
    return decoded.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_weights),
    ("byte_pair_encoding", tokenise),
]


def _documents_path(sf_dir: str) -> str:
    return f"{sf_dir.rstrip('/')}/documents.parquet"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all STAGES to the `documents` table in `sf_dir`.

    Each stage is checkpointed as Parquet in a new directory under `spark.checkpoint.dir`, so a lost executor costs
    at most part of one stage. A checkpoint is deleted once the next is complete, so at most two exist at a time.
    """
    docs = spark.read.parquet(_documents_path(sf_dir))
    base_dir = fresh_folder(spark)
    outputs = OutputTableManager()
    paths = [f"{base_dir}/{name}" for name, _ in STAGES]
    for i, (_, stage) in enumerate(STAGES):
        outputs.write(stage(spark, docs, sf_dir), paths[i])
        outputs.remove(spark, paths[:i])
        docs = spark.read.parquet(paths[i])
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like `run`, but keep each result in `<work>/stages/<name>` so that a restart skips completed stages.

    All stages are rerun if the documents or the vocabulary path have changed.
    """
    path = _documents_path(sf_dir)
    docs = spark.read.parquet(path)
    inputs = {
        "documents": f"{path}@{signature(spark, path)}",
        "vocabulary": str(jobs.VOCABULARY_FILE),
    }
    with Job(spark, sf_dir, work) as job:
        for name, stage in STAGES:
            docs = job.stage(name, partial(stage, spark, docs, sf_dir), **inputs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where the token table is written")
    parser.add_argument(
        "--work",
        help="a folder that keeps the result of every stage, from which a restart goes on",
    )
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    runner = partial(run_resumably, work=arguments.work) if arguments.work else run
    write_table(runner(session, arguments.tables), arguments.output)

"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, redact secrets, sample sources by weight,
and pack the sampled documents. Each stage's output is written to shared storage and read back, so
earlier stages are not recomputed after an executor loss or a restart.

Every stage except the last preserves its input columns, including any extra ones. Stages process the
full text, treat null text as empty, accept null and duplicate ids, and return no rows for empty input.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from perkwise.llm import jobs, mixing, secret_scan, simhash, toxicity
from perkwise.sources.storage import exists, output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, **jobs.SIMHASH_PARAMS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` for modified texts. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its id, so that every source meets its target."""
    return mixing.mix_documents(docs, **jobs.MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicate rows, a position in a training sequence."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to a directory under ``output``.

    Reusing an earlier run's ``output`` resumes after its last completed stage, so different input needs
    a different ``output``. If ``output`` is omitted, the run starts from scratch in a new directory.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = resolve_stage_dir(spark, output_dir, name)
        if not exists(spark, path):
            writer = stage(spark, docs, sf_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs


def resolve_stage_dir(spark: SparkSession, output: str, name: str) -> str:
    """Return a stage's completed output directory, or the next unused path. Partial output is left untouched."""
    attempt_paths = (
        f"{output}/{name}-retry{n}" if n else f"{output}/{name}" for n in count()
    )
    return next(
        path
        for path in attempt_paths
        if exists(spark, f"{path}/_SUCCESS") or not exists(spark, path)
    )

"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from perkwise.llm import (
    embedding_dedup,
    maxscore,
    mixing,
    packing,
    repeated_spans,
    secret_scan,
    simhash,
    tokenizing,
    toxicity,
)

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 2}
MIX_PARAMS = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents; return per-document counts and a hash of the kept text."""
    cleaned = repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 20, k: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is divisible by ``query_step``."""
    vectors = maxscore.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return maxscore.top_k(vectors.where(col("vec_id") % query_step == 0), vectors, k)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.95 and the minimum id in its near-duplicate group."""
    return embedding_dedup.embedding_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_PARAMS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts, a hash of its pattern matches, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("random"),
    )


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and assign the pieces to training sequences, replacing token ids with a checksum."""
    pieces = tokenizing.tokenize_into_pieces(
        documents,
        tokenizing.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    with_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        with_checksums, SEQUENCE_TOKENS, order=("doc_id", "piece", "ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), **SIMHASH_PARAMS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def is_held_out() -> Column:
    """Return a predicate selecting the fifth of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scores = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "clause_weight",
    )


JOBS = {
    job.__name__: job
    for job in (
        repeated_passages,
        nearest_embeddings,
        embedding_groups,
        source_mix,
        secret_report,
        packed_sequences,
        simhash_groups,
        toxicity_scores,
    )
}

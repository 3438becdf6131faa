"""Predefined queries. Each takes ``(spark, data_dir)`` and applies one operator to a full table in that directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import (
    bpe,
    decontamination,
    embeddings,
    jaccard,
    language,
    secret_scan,
    sharding,
    substrings,
    token_counts,
)
from milepost.llm.token_store import TokenStore
from milepost.operators.lineage import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.75."""
    return jaccard.similarity_classes(read_table(spark, data_dir, "documents"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors using a cosine similarity threshold of 0.95."""
    return embeddings.cluster_by_similarity(read_table(spark, data_dir, "embeddings"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store with end token id 2, then read back their positions and checksums."""
    store = TokenStore(spark, create_scratch_folder(spark, "token-store"))
    store.write(read_table(spark, data_dir, "documents"), end_id=2)
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text decoded from them."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), packed=True, round_trip=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200 bytes or more; return per-document counts and a digest of the remainder."""
    return substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets by kind and verdict, using ``source`` as owner and ``doc_id`` as repository."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_by(field: str, values: tuple[str, ...]) -> list[Column]:
        return [
            F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")
            for value in values
        ]

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_by("kind", secret_scan.BASE_KINDS),
        F.sha2(
            format_spans(filter_findings("kind", *secret_scan.BASE_KINDS)), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        *count_by("verdict", secret_scan.VERDICTS),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents (``held_out``) excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_language(
        docs, language.fit_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, clustered by language, source and length."""
    dimensions = {name: F.col(name) for name in ("lang", "source", "n_chars")}
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), dimensions, 8, "bytes"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )

"""Tokenize raw documents after language filtering, deduplication, decontamination and secret redaction.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All but the last preserve their input columns, including extra ones. Every stage
accepts an empty DataFrame, and none truncates long texts.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import bpe, corpus, decontamination, jaccard, language, secret_scan
from milepost.llm.queries import read_table
from milepost.operators.lineage import scratch_scope
from milepost.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, contains no letters or matches none of the languages in ``lang``.

    Rows with a null ``lang`` are excluded from profile fitting. They are still filtered like any other row, as are
    rows with a null or duplicate id.
    """
    with corpus.small_arrow_batches(spark):
        return language.filter_by_language(docs, language.fit_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, and one row per duplicate id.

    Rows with no words or a null id are not clustered and are retained.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table, regardless of id. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, using different masks for likely live credentials and copied examples.

    ``n_chars`` is updated when the text changes. A null ``source`` counts as a single owner, and null texts stay null.
    """
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row into ``doc_id``, ``n_tokens`` and ``ids``. A null text produces no token ids."""
    with corpus.in_steps(spark) as materialize:
        return materialize(bpe.encode(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope() as materialize_result:
        for _, stage in cleaning_stages:
            with scratch_scope() as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)

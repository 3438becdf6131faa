"""End-to-end pipeline tests on a corpus with a test case for each stage."""

import pyarrow as pa

import corpus_pipeline
from milepost.llm import bpe
from tests.llm.samples import make_documents, apply_random_edits, random_text

# Fake credential used only for testing.
CREDENTIAL = "password=7be09a41c6d3f852"


def write_corpus(spark, output_dir, rows, benchmark_rows):
    make_documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    spark.createDataFrame(benchmark_rows, "item_id bigint, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {
        **{seed: random_text(seed, 150) for seed in range(10)},
        10: random_text(10, 60_000),
    }
    rows = [
        *((doc_id, text, "xx", "web") for doc_id, text in clean.items()),
        (0, clean[0], "xx", "web"),
        (None, random_text(11, 40)),
        *((20, None), (21, ""), (22, "12 34"), (23, "совсем другой язык")),
        *((30, clean[1]), (31, apply_random_edits(clean[2], 1, 2))),
        (40, f"{random_text(40, 100)} {random_text(99, 30)}"),
        (50, f"{random_text(50, 30)} {CREDENTIAL}"),
    ]
    encoded = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, random_text(99, 30))])
    )
    expected = {
        **clean,
        None: random_text(11, 40),
        50: f"{random_text(50, 30)} password=<SECRET>",
    }
    assert sorted(map(tuple, bpe.decode(encoded).collect()), key=str) == sorted(
        expected.items(), key=str
    )


def test_stages_accept_empty_input_and_filters_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs = make_documents(spark, [])
    *filtered, encoded = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(result.dtypes == docs.dtypes and result.isEmpty() for result in filtered)
        and encoded.isEmpty()
    )


def test_encode_stage_limits_arrow_batch_size(spark, monkeypatch):
    def get_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    monkeypatch.setattr(
        bpe, "encode", lambda docs: docs.mapInArrow(get_batch_sizes, "size bigint")
    )
    docs = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    assert (
        max(size for (size,) in corpus_pipeline.encode(spark, docs, "").collect())
        < 5 << 20
    )

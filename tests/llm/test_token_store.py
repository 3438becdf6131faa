"""Round-trip and random-access tests for directly addressable codes (DACs) and the token store."""

import struct
import zlib

import numpy as np
import pytest

from milepost.llm import queries
from milepost.llm.kernels.addressable_codes import (
    DacReader,
    optimal_chunk_widths,
    encode,
)
from milepost.llm.token_store import TokenStore
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
)


def skewed_ids(count, bits):
    rng = np.random.default_rng(count)
    return rng.integers(0, 1 << np.minimum(rng.geometric(0.2, count), bits))


@pytest.mark.parametrize("count", [1, 7, 511, 512, 513, 3000])
@pytest.mark.parametrize("bits", [1, 16, 31])
def test_ids_round_trip_individually_and_in_bulk(count, bits):
    ids = skewed_ids(count, bits)
    data = b"pad" + encode(ids)
    reader = DacReader(lambda size, offset: data[offset : offset + size], 3)
    assert reader.decode().tolist() == list(reader) == ids.tolist()


def test_random_access_reads_few_bytes_of_compressed_data():
    ids, read_sizes = skewed_ids(200_000, 16), []
    data = encode(ids)
    reader = DacReader(
        lambda size, offset: read_sizes.append(size) or data[offset : offset + size]
    )
    assert reader[int(ids.argmax())] == ids.max()
    assert (
        len(optimal_chunk_widths(ids)) > 2
        and sum(read_sizes) < 300
        and len(data) < len(ids)
    )


def test_store_writes_all_rows_in_doc_id_order(spark, tmp_path, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 80) for seed in range(40)),
        random_text(1, 120_000),
    ]
    rows = [
        *zip(range(100, -1000, -3), texts),
        (None, "no id"),
        (5, "twice"),
        (5, "twice"),
    ]
    store = TokenStore(spark, str(tmp_path / "my störe"))
    store.write(make_documents(spark, rows), end_id=2, segment_bytes=1000)
    # Simulate an orphan file left by a failed task attempt.
    (tmp_path / "my störe" / "codes" / "000000-lost.dac").write_bytes(b"DAC1")

    expected, token_stream = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*library_ids(text), 2]
        expected.append((doc_id, len(token_stream), len(ids), ids))
        token_stream += ids
    assert sorted(store.read().collect(), key=lambda row: row.start) == expected

    valid_positions = [0, 0, len(token_stream) - 1, *range(1, len(token_stream), 997)]
    positions = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, -1, len(token_stream), None]],
        "position bigint",
    )
    assert sorted(store.tokens_at(positions).collect()) == sorted(
        {(pos, token_stream[pos]) for pos in valid_positions}
    )
    with pytest.raises(FileExistsError):
        store.write(make_documents(spark, rows), end_id=2)


def test_empty_table(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_documents(spark, []), end_id=2)
    assert store.read().collect() == []


def test_query_on_sample_data(spark, data_root, library_ids):
    data_dir = str(data_root / "sf0.001")
    expected = {}
    start = 0
    for doc_id, text in sorted(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = [*library_ids(text), 2]
        expected[doc_id] = (
            doc_id,
            start,
            len(ids),
            zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
        )
        start += len(ids)
    assert collect_by_id(queries.stored_token_ids(spark, data_dir)) == expected

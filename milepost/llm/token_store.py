"""Store token ids on disk as directly addressable codes (DACs), a compressed format with random access.

A store is a folder with binary files in ``codes/`` and a Parquet ``manifest``. Each file is a sequence of segments,
and each segment encodes a run of consecutive documents. The manifest has one row per segment: ``file``, ``offset``,
``start`` (its global token position), ``n_tokens``, and the ``doc_ids`` and ``lengths`` of its documents.

Each task attempt writes its own file, and only files listed in the manifest belong to the store. Failed or retried
tasks are therefore safe, and a store is complete once its manifest is written.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.folders import Folder
from milepost.llm import corpus
from milepost.llm.kernels import addressable_codes
from milepost.llm.kernels.arrays import (
    binary_array,
    list_array,
    split_batches,
    to_offsets,
)
from milepost.llm.kernels.byte_level import SLICE_BYTES, load_library_encoder
from milepost.llm.kernels.memory import releasing_memory
from milepost.operators.joins import lookup_join
from milepost.operators.lineage import scratch_table
from milepost.operators.numbering import with_running_total

_SEGMENT_SCHEMA = "part int, file string, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>"
_SEGMENTS_PER_TASK = 32
# Positions are matched to segments by an equi-join on buckets of 2 ** _STRETCH_BITS tokens.
_STRETCH_BITS = 18


class TokenStore:
    """A token store in a folder that must be accessible to both Spark and ``pyarrow.fs`` on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._codes_uri = (self._folder / "codes").uri

    @property
    def manifest(self) -> DataFrame:
        """The manifest table, with one row per segment."""
        return self._spark.read.parquet(f"{self._folder.path}/manifest")

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        segment_bytes: int = SLICE_BYTES,
    ) -> None:
        """Encode texts with the tokenizers library, append ``end_id`` to each and write them in ascending id order.

        A segment holds about ``segment_bytes`` of text, or a single longer text. Null text is treated as empty and
        stored as just the end id. Every row is a document: null ids sort first, and duplicate ids are ordered by a
        hash of the text. Empty input produces an empty store. An existing store is never overwritten.
        """
        if not 0 <= end_id < 1 << 31:
            raise ValueError("the end id must be a non-negative 32-bit integer")
        if (self._folder / "manifest").exists():
            raise FileExistsError(self._folder.path)
        encoder = corpus.broadcast_model(
            self._spark, load_library_encoder(tokenizer_path)
        )
        codes_uri = self._codes_uri

        @releasing_memory
        def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segments = split_batches(batches, segment_bytes)
            if (first := next(segments, None)) is None:
                return
            filesystem, folder = fs.FileSystem.from_uri(codes_uri)
            filesystem.create_dir(folder)
            partition_id = TaskContext.get().partitionId()
            name = f"{partition_id:06}-{uuid.uuid4().hex}.dac"
            with filesystem.open_output_stream(
                f"{folder}/{name}", compression=None
            ) as stream:
                for batch in chain([first], segments):
                    ids, offsets = encoder.value.encode(batch["text"])
                    ids, offset, list_offsets = (
                        np.insert(ids, offsets[1:], end_id),
                        stream.tell(),
                        [0, len(batch)],
                    )
                    stream.write(addressable_codes.encode(ids))
                    location = {
                        "part": pa.array([partition_id], pa.int32()),
                        "file": [name],
                        "offset": [offset],
                    }
                    doc_cols = {
                        "doc_ids": batch["doc_id"],
                        "lengths": np.diff(offsets) + 1,
                    }
                    list_cols = {
                        column: list_array(values, list_offsets)
                        for column, values in doc_cols.items()
                    }
                    yield pa.record_batch(
                        {**location, "n_tokens": [len(ids)], **list_cols}
                    )

        # Sort before encoding: range partitioning samples its input, so sorting afterwards would encode twice.
        ordered = (
            corpus.select_texts(docs)
            .withColumn("tie", F.xxhash64("text"))
            .orderBy("doc_id", "tie")
        )
        with corpus.in_steps(self._spark):
            segments = scratch_table(ordered.mapInArrow(write_file, _SEGMENT_SCHEMA))
            ends = with_running_total(
                segments, [], ["part", "offset"], F.col("n_tokens"), "end"
            )
            manifest = ends.selectExpr(
                "file",
                "offset",
                "end - n_tokens AS start",
                "n_tokens",
                "doc_ids",
                "lengths",
            )
            manifest.write.parquet(f"{self._folder.path}/manifest")

    def read(self, packed: bool = False) -> DataFrame:
        """Decode all documents into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (including the end id).

        ``ids`` is an array or, if ``packed``, a binary value of little-endian 32-bit integers.
        """
        codes_uri = self._codes_uri

        @releasing_memory
        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, folder = fs.FileSystem.from_uri(codes_uri)
            for segment in chain.from_iterable(
                batch.to_struct_array() for batch in batches
            ):
                with filesystem.open_input_file(f"{folder}/{segment['file']}") as file:
                    ids = (
                        addressable_codes.DacReader(
                            file.read_at, segment["offset"].as_py()
                        )
                        .decode()
                        .astype("<i4")
                    )
                offsets = to_offsets(segment["lengths"].values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": segment["doc_ids"].values,
                        "start": segment["start"].as_py() + offsets[:-1],
                        "n_tokens": segment["lengths"].values,
                        "ids": (binary_array if packed else list_array)(ids, offsets),
                    }
                )

        n_tasks = max(
            self.manifest.count() // _SEGMENTS_PER_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        return self.manifest.repartition(n_tasks).mapInArrow(read_segments, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` by random access, ignoring any out of range."""
        codes_uri = self._codes_uri

        @releasing_memory
        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, folder = fs.FileSystem.from_uri(codes_uri)
            for batch in batches:
                by_segment = (
                    pa.table(batch)
                    .group_by(["file", "offset", "start"])
                    .aggregate([("position", "list")])
                )
                for name, offset, start, segment_positions in zip(
                    *by_segment.to_pydict().values()
                ):
                    with filesystem.open_input_file(f"{folder}/{name}") as file:
                        reader = addressable_codes.DacReader(file.read_at, offset)
                        ids = pa.array(
                            [
                                reader[position - start]
                                for position in segment_positions
                            ],
                            pa.int32(),
                        )
                    yield pa.record_batch(
                        {"position": segment_positions, "token_id": ids}
                    )

        last = F.col("start") + F.col("n_tokens") - 1
        buckets = F.explode(
            F.sequence(
                F.shiftright("start", _STRETCH_BITS), F.shiftright(last, _STRETCH_BITS)
            )
        )
        segments = self.manifest.select(
            "file", "offset", "start", "n_tokens", buckets.alias("stretch")
        )
        requested = positions.select(F.col("position").cast("bigint")).distinct()
        return (
            lookup_join(
                requested.withColumn(
                    "stretch", F.shiftright("position", _STRETCH_BITS)
                ),
                segments,
                ["stretch"],
            )
            .filter(F.col("position").between(F.col("start"), last))
            .select("file", "offset", "start", "position")
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position bigint, token_id int")
        )

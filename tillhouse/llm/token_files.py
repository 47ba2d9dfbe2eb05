"""Storage for a corpus as a single stream of token ids in Re-Pair-compressed shards.

``shards`` is a Parquet table with one row per shard, holding its document ids, document lengths
and grammar. Each grammar array is stored as Zstandard-compressed byte planes of 32-bit integers.
Each task writes one *part*, a contiguous run of shards, and the ``parts`` table records each
part's start offset in the stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, lengths_to_offsets, split_by_weight
from tillhouse.llm.batches import limit_arrow_batch_size
from tillhouse.llm.columns import to_valid_utf8
from tillhouse.llm.grammar import Grammar, compress
from tillhouse.llm.word_encoder import WordEncoder, check_byte_level
from tillhouse.operators.frames import task_count

_ARRAY_COLUMNS = ("left", "right", "lengths", "sequence")
_SHARDS_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "first_rule bigint, left binary, right binary, lengths binary, sequence binary"
)
_PARTS_SCHEMA = "part int, part_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

# Keep row groups small, because Spark reads all shards in a row group at once.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
# A task's tokenizer gets faster the more words it has seen, so parts are larger than input splits.
_SPLITS_PER_PART = 4
_ENCODE_BATCH_BYTES = 10 * 2**20


class TokenFiles:
    """Reader and writer for a directory of token files on any Spark-accessible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        limit_arrow_batch_size(spark)

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        shard_tokens: int = 2**18,
        doc_id_col: str = "doc_id",
        text_col: str = "text",
        order_by: Sequence[str] = (),
    ) -> None:
        """Tokenize each document in full, append ``end_id`` and write the token ids as shards.

        Documents are sorted in ascending order by the ``order_by`` columns, then by id. Include
        ``shuffle_key`` in ``order_by`` to preserve the order of a mixed epoch.

        The directory must not already contain token files. A shard holds whole documents up to
        ``shard_tokens`` tokens, or a single longer document. Null or empty text is encoded as just
        ``end_id``. Nulls sort first, ties on id are broken by a hash of the text, and duplicate
        rows are preserved. Other columns are ignored. Empty input produces a valid, empty stream.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        check_byte_level(tokenizer_json)
        key_cols = [f"key_{i}" for i in range(len(order_by))]
        projected_docs = docs.select(
            F.col(doc_id_col).cast("bigint"), to_valid_utf8(text_col), *order_by
        )
        projected_docs = projected_docs.toDF("doc_id", "text", *key_cols)
        parallelism = self.spark.sparkContext.defaultParallelism
        sort_keys = *key_cols, "doc_id", F.xxhash64("text")
        partitioned_docs = projected_docs.repartitionByRange(
            max(task_count(projected_docs) // _SPLITS_PER_PART, parallelism), *sort_keys
        )
        sorted_docs = partitioned_docs.sortWithinPartitions(*sort_keys).withColumn(
            "part", F.spark_partition_id()
        )
        encode = partial(_encode_partition, tokenizer_json, end_id, shard_tokens)
        shards = sorted_docs.drop(*key_cols).mapInArrow(encode, _SHARDS_SCHEMA)
        shards.write.options(**_ROW_GROUP_OPTIONS).parquet(f"{self.path}/shards")

        part_sizes = sorted(
            self._table("shards", _SHARDS_SCHEMA)
            .groupBy("part")
            .sum("n_tokens")
            .collect()
        )
        part_starts = accumulate((size for _, size in part_sizes), initial=0)
        parts_table = pa.table(
            {
                "part": [part for part, _ in part_sizes],
                "part_start": list(part_starts)[:-1],
            }
        )
        self.spark.createDataFrame(parts_table, _PARTS_SCHEMA).coalesce(
            1
        ).write.parquet(f"{self.path}/parts")

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its ``start`` offset in the token stream."""
        # Safe to broadcast: the table has one small row per write task.
        parts = F.broadcast(self._table("parts", _PARTS_SCHEMA))
        joined = self._table("shards", _SHARDS_SCHEMA).join(parts, "part")
        return joined.withColumn("start", F.col("part_start") + F.col("offset"))

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode all shards and return each ``doc_id`` with its ``start`` offset and ``n_tokens``.

        ``ids_crc32`` is the CRC-32 of the decoded ids as little-endian 32-bit integers. The ids
        are included as ``token_ids`` unless ``with_ids`` is false.
        """
        schema = (
            f"{_DOCUMENTS_SCHEMA}, token_ids array<int>"
            if with_ids
            else _DOCUMENTS_SCHEMA
        )
        return self.shards().mapInArrow(partial(_decode_documents, with_ids), schema)

    def span(self, start: int, end: int) -> DataFrame:
        """Decode only the token range ``[start, end)``, returning one row per overlapping shard."""
        shard_start = F.col("start")
        shard_end = F.col("start") + F.col("n_tokens")
        overlapping_shards = self.shards().filter(
            F.greatest(shard_start, F.lit(start)) < F.least(shard_end, F.lit(end))
        )
        decode = partial(_decode_span, start, end)
        return overlapping_shards.mapInArrow(
            decode, "start bigint, token_ids array<int>"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def _encode_partition(
    tokenizer_json: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, tokens_written = None, 0
    for batch in _coalesce_batches(batches):
        encoder = encoder or WordEncoder(tokenizer_json)
        token_ids, lengths = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(lengths), end_id)
        lengths = lengths + 1
        offsets = lengths_to_offsets(lengths)
        for doc_slice in split_by_weight(lengths, shard_tokens):
            start = offsets[doc_slice.start]
            end = offsets[doc_slice.stop]
            grammar = compress(token_ids[start:end])
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "offset": [tokens_written + start],
                    "n_tokens": [end - start],
                    "doc_ids": to_list_array(
                        batch["doc_id"][doc_slice], [doc_slice.stop - doc_slice.start]
                    ),
                    "doc_tokens": [lengths[doc_slice]],
                    "first_rule": [grammar.first_rule],
                    **{
                        name: [_compress_array(getattr(grammar, name))]
                        for name in _ARRAY_COLUMNS
                    },
                }
            )
        tokens_written += len(token_ids)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(buffered_batch.nbytes for buffered_batch in buffer)
            >= _ENCODE_BATCH_BYTES
        ):
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _compress_array(values: np.ndarray) -> bytes:
    byte_planes = values.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_array(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _iter_shard_grammars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar(
                shard["first_rule"],
                *(_decompress_array(shard[name]) for name in _ARRAY_COLUMNS),
            )


def _decode_documents(
    with_ids: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        token_ids = grammar.expand(0, shard["n_tokens"]).astype("<i4", copy=False)
        offsets = lengths_to_offsets(shard["doc_tokens"])
        columns = {
            "doc_id": pa.array(shard["doc_ids"], pa.int64()),
            "start": shard["start"] + offsets[:-1],
            "n_tokens": shard["doc_tokens"],
            "ids_crc32": [
                zlib.crc32(token_ids[start:end]) for start, end in pairwise(offsets)
            ],
        }
        if with_ids:
            columns["token_ids"] = to_list_array(token_ids, shard["doc_tokens"])
        yield pa.record_batch(columns)


def _decode_span(
    start: int, end: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        local_start = max(start - shard["start"], 0)
        token_ids = grammar.expand(
            local_start, min(end - shard["start"], shard["n_tokens"])
        )
        yield pa.record_batch(
            {
                "start": [shard["start"] + local_start],
                "token_ids": to_list_array(token_ids, [len(token_ids)]),
            }
        )

"""Run NumPy code over text columns in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import split_by_weight

BLOCK_BYTES = 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MiB to 4 MiB, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(4 * BLOCK_BYTES))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts up to ``BLOCK_BYTES``. An oversized text gets its own slice."""
    return split_by_weight(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying ``iter_text_slices`` to its ``text`` column."""
    for batch in batches:
        yield from (batch[span] for span in iter_text_slices(batch["text"]))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    pinned: bool = False,
) -> Column:
    """Apply ``func`` to blocks of texts as an Arrow UDF. The texts must not be null.

    Only the text column is sent to Python; other columns stay in the JVM. Set ``pinned`` to mark
    the UDF nondeterministic, so Spark does not recompute it for each downstream Python UDF.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[span]) for span in iter_text_slices(texts)])

    return (process_batch.asNondeterministic() if pinned else process_batch)(text)

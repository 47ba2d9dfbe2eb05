"""Mix sources to target weights by Poisson resampling, using only Spark SQL."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.literals import map_lookup
from tillhouse.llm.columns import let, pack, unpack, to_valid_utf8
from tillhouse.operators.frames import materialize
from tillhouse.operators.lookup import Lookup

# Explode copies in chunks of this size so that millions of copies never form a single array.
_COPIES_PER_LIST = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Resample and shuffle documents so that each source has its target share of characters.

    Shares are proportional to ``weights``, and unlisted sources are dropped. Without weights, they
    are proportional to each source's character count raised to ``exponent``: 1 preserves the input
    mix and 0 makes it uniform. The output has about ``epochs`` times the input's characters.

    Each document's number of copies is Poisson distributed with its source's ``repetition_rate`` as
    the mean, so some documents are not sampled. ``copy`` numbers the copies from 0. The output is
    globally sorted by ascending ``shuffle_key``. Sampling and keys use hashes of the seed, id and
    text, so the result is independent of partitioning and retries. Texts are shuffled once.

    Null sources are grouped as one source, which ``weights`` cannot reference. Null text is treated
    as empty, and a source with no characters is not sampled. Ids may be null, and duplicate rows
    are sampled identically. Empty input gives empty output. Existing columns with an output name
    are overwritten; all others are preserved.
    """
    if not all(
        0 <= value < math.inf for value in (epochs, exponent, *(weights or {}).values())
    ):
        raise ValueError("weights, exponent and epochs must be finite and not negative")
    packed = pack(
        docs,
        source=F.struct(F.col(source).cast("string").alias("name")),
        chars=F.length(to_valid_utf8(text)),
        draw=F.xxhash64(F.lit(seed), doc_id, text),
    )
    source_rates = _compute_sampling_rates(packed, weights, exponent, epochs)
    cdf_lookup = Lookup(_build_poisson_cdfs(source_rates), ["source"], source_rates)
    with_cdf = cdf_lookup.attach(packed, "draw", "inner")

    cdf_index = let(
        _hash_to_uniform(F.col("draw")),
        lambda u: F.size(F.filter("cdf", lambda p: p <= u)),
    )
    with_copy_counts = with_cdf.withColumn("copies", F.col("least") + cdf_index)
    chunk_starts = F.when(
        F.expr("copies > 0"), F.expr(f"sequence(0, copies - 1, {_COPIES_PER_LIST})")
    )
    copy_indices = F.expr(
        f"sequence(first, least(first + {_COPIES_PER_LIST}, copies) - 1)"
    )
    mixed = unpack(
        with_copy_counts.withColumn("first", F.explode(chunk_starts)).withColumn(
            "copy", F.explode(copy_indices)
        ),
        repetition_rate=F.col("rate"),
        copy=F.col("copy"),
        shuffle_key=_hash_to_uniform(F.xxhash64("draw", "copy")),
    )
    # The keys are uniform, so balanced range partitions need no sampling pass.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (F.col("shuffle_key") * num_partitions).cast("int")
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map the top 53 bits of a hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def _compute_sampling_rates(
    docs: DataFrame, weights: Mapping[str, float] | None, exponent: float, epochs: float
) -> DataFrame:
    """Return each sampled ``source`` with its row ``count`` and ``rate`` (mean copies per row)."""
    source_sizes = docs.groupBy("source").agg(
        F.sum("chars").alias("chars"), F.count("*").alias("count")
    )
    if weights is None:
        weight = F.pow("chars", F.lit(exponent))
    else:
        weight = map_lookup(F.col("source.name"), weights, "double")
    sources = materialize(source_sizes.filter("chars > 0").withColumn("weight", weight))
    total_chars, total_weight = sources.agg(F.sum("chars"), F.sum("weight")).first()
    chars_per_weight = epochs * total_chars / total_weight if total_weight else 0.0
    rate = F.col("weight") * chars_per_weight / F.col("chars")
    return sources.select("source", "count", rate.alias("rate")).filter("rate > 0")


def _build_poisson_cdfs(source_rates: DataFrame) -> DataFrame:
    """Build each source's Poisson ``cdf`` array, starting at the count ``least``.

    It covers nine standard deviations plus twenty on either side of the mean; the remaining tails
    are too unlikely for a 53-bit draw. Working in log space avoids underflow at large rates.
    """
    rate = F.col("rate")
    half_width = 9 * F.sqrt("rate") + 20
    with_lower_bound = source_rates.withColumn(
        "least", F.greatest(F.floor(rate - half_width), F.lit(0))
    )
    support = with_lower_bound.withColumn(
        "k", F.explode(F.sequence("least", F.ceil(rate + half_width)))
    )
    cumulative_window = Window.partitionBy("source").orderBy("k")
    log_ratio = F.when(F.col("k") > F.col("least"), F.log(rate / F.col("k"))).otherwise(
        0.0
    )
    masses = support.withColumn("mass", F.exp(F.sum(log_ratio).over(cumulative_window)))
    cumulative_masses = masses.withColumn(
        "below", F.sum("mass").over(cumulative_window)
    )
    unnormalized_cdfs = cumulative_masses.groupBy("source", "rate", "least").agg(
        F.sort_array(F.collect_list("below")).alias("sums"),
        F.max("below").alias("total"),
    )
    cdf = F.transform("sums", lambda cumulative_mass: cumulative_mass / F.col("total"))
    return unnormalized_cdfs.select("source", "rate", "least", cdf.alias("cdf"))

"""Computes temperature-based source weights and samples documents to match them.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the natural distribution and 0 makes it uniform. Both the entropy of the weights
and the upsampling of the smallest source increase as the exponent decreases, so each constraint is
solved by bisection.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from maitre.llm.documents import (
    ID_ONLY,
    pack_columns,
    repartition_small_input,
    unpack_columns,
)
from maitre.operators.joins import skew_join
from maitre.operators.scans import add_row_numbers, scan
from maitre.runtime.scratch import materialize


@dataclass(frozen=True)
class MixtureTarget:
    """Constraints on a source mixture.

    ``evenness`` is the minimum entropy of the weights, relative to uniform weights. No source may
    be read more than ``max_epochs`` times; this limit takes precedence if the two conflict.
    ``budget`` is the number of tokens to sample and defaults to the total token count.
    """

    evenness: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None


def plan_mixture(
    source_sizes: DataFrame, target: MixtureTarget = MixtureTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``quota`` to per-source ``tokens`` counts.

    Sources with no tokens are dropped. Raises ValueError if the budget cannot be met within
    ``max_epochs``. Only the distinct sizes are collected to the driver, which is fewer than
    ``sqrt(2 * total_tokens)`` rows regardless of the number of sources.
    """
    source_sizes = source_sizes.filter("tokens > 0")
    histogram = source_sizes.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    total_tokens = tokens @ source_counts
    budget = total_tokens if target.budget is None else target.budget
    if total_tokens and budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget:.0f} tokens take more than {target.max_epochs} epochs"
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return tokens**exponent / (tokens**exponent @ source_counts)

    def has_low_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent)))
            @ source_counts
        )
        return entropy < target.evenness * np.log(source_counts.sum())

    def meets_epoch_limit(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / tokens).max() <= target.max_epochs

    exponent = (
        max(_bisect(has_low_entropy), _bisect(meets_epoch_limit))
        if total_tokens
        else 1.0
    )
    weight = F.pow("tokens", exponent) / float(tokens**exponent @ source_counts or 1)
    quota = F.round(weight * float(budget)).cast("bigint")
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame,
    target: MixtureTarget = MixtureTarget(),
    tokens: Column | None = None,
    block_tokens: int = 100_000,
    seed: int = 0,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Sample documents to fill the token quota of each ``source``, returning one row per sample.

    ``tokens`` is a document's token count and defaults to its word count. Each source is
    hash-partitioned into blocks of about ``block_tokens``. Every epoch reads the blocks in a new
    random order, until the quota is met to within half a document. No document is resampled before
    all others in its source have been sampled, and no task holds more than one block of a source.

    Adds ``source``, its ``weight``, ``n_tokens``, a zero-based ``epoch``, and a ``position`` from 0
    to 1. When sorted by position, any contiguous range of the result follows the target weights.

    A null source is treated as its own source. Documents with no tokens, such as those with null or
    empty text, are never sampled. Rows are counted individually, even with null or duplicate ids,
    and duplicate rows that would overflow a block are salted across all blocks. The result is
    deterministic for the same rows and ``seed``, regardless of input order or partitioning.
    """
    token_count = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    rows = pack_columns(
        repartition_small_input(docs),
        keep,
        struct("source").alias("origin"),
        token_count.cast("bigint").alias("n_tokens"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
    )
    rows = materialize(rows).filter("n_tokens > 0")
    sizes = rows.groupBy("origin").agg(F.sum("n_tokens").alias("tokens"))
    plan = materialize(plan_mixture(sizes, target))

    block = pmod("lot", ceil(col("tokens") / block_tokens))
    rows = _salt_duplicate_rows(rows, block_tokens)
    bucketed = skew_join(rows, plan.select("origin", "tokens"), "origin").withColumn(
        "block", block
    )
    sizes = bucketed.groupBy("origin", "block").agg(F.sum("n_tokens").alias("size"))
    block_epochs = _expand_block_epochs(sizes, plan, seed)

    window = Window.partitionBy("origin", "block").orderBy("lot", "n_tokens")
    running_tokens = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return unpack_columns(
        bucketed.withColumn("middle", running_tokens - col("n_tokens") / 2)
        .join(block_epochs, ["origin", "block"])
        .withColumn("position", expr("(block_start + middle) / quota"))
        .filter("position < 1")
        .select("kept", "origin.source", "weight", "n_tokens", "epoch", "position")
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _salt_duplicate_rows(rows: DataFrame, block_tokens: int) -> DataFrame:
    """Salt the ``lot`` hash of duplicate rows whose combined tokens exceed the block size."""
    keys = ["origin", "lot"]
    key_stats = rows.groupBy(*keys).agg(
        count("*").alias("rows"), F.sum("n_tokens").alias("size")
    )
    hot_keys = materialize(
        key_stats.filter(f"rows > 1 AND size > {block_tokens}").select(keys)
    )
    if hot_keys.isEmpty():
        return rows
    duplicates = skew_join(rows, hot_keys, keys, "left_semi")
    duplicates = materialize(
        duplicates.withColumn("row", monotonically_increasing_id())
    )
    salted = add_row_numbers(duplicates, keys, "row", "copy").withColumn(
        "lot", xxhash64("lot", "copy")
    )
    return skew_join(rows, hot_keys, keys, "left_anti").unionByName(
        salted.drop("row", "copy")
    )


def _expand_block_epochs(blocks: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return one row per block read in each epoch, with its cumulative token offset per source."""
    block_epochs = materialize(
        skew_join(blocks, plan.filter("quota > 0"), "origin", "inner")
        .withColumn("epoch", expr("explode(sequence(0, int((quota - 1) DIV tokens)))"))
        .withColumn("turn", xxhash64(lit(seed), "origin", "epoch", "block"))
    )
    return (
        scan(
            block_epochs,
            ["origin", "epoch"],
            "turn",
            before={"earlier": (F.sum, col("size"))},
        )
        .withColumn("block_start", expr("epoch * tokens + coalesce(earlier, 0)"))
        .filter("block_start < quota")
        .select("origin", "block", "epoch", "block_start", "quota", "weight")
    )

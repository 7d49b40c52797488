"""Weighted interleaving of sources using proportionate-fair scheduling (Baruah et al., 1996).

Each source is randomly ordered and split into blocks of documents, with one block per output slot.
Block j of a source with weight w has release slot floor(j / w) and exclusive deadline
ceil((j + 1) / w). Each slot is assigned the released block with the earliest deadline, so after any
t slots every source is less than one block away from its target of w * t.

Sources, blocks and slots are all DataFrame rows, so there may be any number of each. Slots are
computed from source sizes alone, and attaching them to the documents takes a single shuffle.
Only built-in functions are used.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmeter.functions.measures import zero_if_null
from callmeter.llm.columns import draw, literal_array, pack_rows, unpack_rows
from callmeter.llm.deadlines import assign_slots
from callmeter.session import materialize

# A block index multiplied by the sum of the shares can overflow 64 bits.
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"

Weights = Mapping[str | None, float]


def compute_temperature_weights(
    documents: DataFrame, exponent: float = 0.5
) -> DataFrame:
    """Return a `quota` per `source`, proportional to `size ** exponent` and capped at its size.

    This downsamples the largest sources and never upsamples. Every source gets its own quota,
    however small it is, and null is treated as a source.
    """
    sizes_df = materialize(documents.groupBy("source").agg(F.count("*").alias("size")))
    # Safe to collect: n documents give fewer than sqrt(2 * n) distinct source sizes.
    histogram = sizes_df.groupBy("size").count().collect()
    total = sum(size * num_sources for size, num_sources in histogram)
    scale = total / (
        math.fsum(size**exponent * num_sources for size, num_sources in histogram) or 1
    )
    target_count = F.rint(scale * F.col("size") ** exponent).cast("long")
    return sizes_df.select("source", F.least("size", target_count).alias("quota"))


def schedule_documents(
    documents: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each row a position in the output stream, ordered by `slot` and then `source_rank`.

    Also adds the `target_weight` of the row's source and the `release` and `deadline` of its block.
    If `weights` is a mapping, `in_mixture` is true until the first slot that a source cannot fill,
    after which the weights no longer hold. The None key's weight is shared by the null source and
    all unlisted sources. If `weights` is a DataFrame with one integer `quota` per `source`, the
    quotas are the weights and the mixture is the first `quota` documents of each source. Weights
    are never rounded. Rows without a weight get nulls and are excluded from the mixture.

    Text content is not inspected. Rows are ordered by a hash of `doc_id`, so rows with a null or
    duplicate id get distinct, consecutive ranks. Empty input is supported.
    Output columns overwrite existing columns of the same name; all other columns pass through.
    """
    if block_size < 1:
        raise ValueError("a block holds at least one document")
    num_ranges = 4 * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    packed_df = pack_rows(
        documents, source=F.col("source"), lot=draw(F.lit(seed), "doc_id")
    )
    packed_df, shares_df = _assign_source_keys(
        packed_df.withColumn("range", (F.col("lot") * num_ranges).cast("int")), weights
    )

    # Rank within hash ranges to avoid sorting an entire source in a single task.
    rank_offset = F.sum("count").over(
        Window.partitionBy("lane").orderBy("range")
    ) - F.col("count")
    counts_df = materialize(
        packed_df.groupBy("lane", "range").count().withColumn("earlier", rank_offset)
    )
    ranks = F.explode(F.sequence("earlier", F.col("earlier") + F.col("count") - 1))
    positions_df = counts_df.select("lane", "range", ranks.alias("rank"))
    positions_df = positions_df.withColumn("block", _integer_divide("rank", block_size))

    schedule_df = _schedule_blocks(shares_df, counts_df, positions_df, block_size)
    if isinstance(weights, DataFrame):
        in_mixture = F.col("rank") < F.col("share")
    else:
        (cutoff_slot,) = (
            schedule_df.filter("block = unfilled").agg(F.min("slot")).first()
        )
        in_mixture = F.col("slot") < F.lit(cutoff_slot)
    position = F.struct(
        "weight", "rank", "release", "deadline", "slot", in_mixture.alias("kept")
    )
    positions_df = positions_df.join(schedule_df, ["lane", "block"]).select(
        "lane", "range", position.alias("place")
    )
    return unpack_rows(
        _assign_positions(packed_df, positions_df),
        target_weight=F.col("place.weight"),
        source_rank=F.col("place.rank"),
        release=F.col("place.release"),
        deadline=F.col("place.deadline"),
        slot=F.col("place.slot"),
        in_mixture=F.coalesce("place.kept", F.lit(False)),
    )


def build_mixture(
    documents: DataFrame,
    weights: Weights | DataFrame,
    block_size: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `schedule_documents` includes in the mixture, unchanged and in order.

    Extra columns may have any name, including those of columns that `schedule_documents` adds.
    """
    packed_df = pack_rows(documents, doc_id=F.col("doc_id"), source=F.col("source"))
    mixture_df = schedule_documents(packed_df, weights, block_size, seed).filter(
        "in_mixture"
    )
    return mixture_df.orderBy("slot", "source_rank").select("row.*")


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers with exactly the same ratios."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        name: Fraction(str(weight)) for name, weight in weights.items() if weight
    }
    total = sum(exact_weights.values())
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    if period >= 10**38:
        raise ValueError("the weights need more than 38 digits as whole numbers")
    return {
        name: int(weight / total * period) for name, weight in exact_weights.items()
    }


def _assign_source_keys(
    df: DataFrame, weights: Weights | DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their weight lookup key (`lane`), and the keys with a positive `share`."""
    if isinstance(weights, DataFrame):
        shares_df = weights.select(
            _source_key("source"),
            F.col("quota").cast(_WIDE_DECIMAL_TYPE).alias("share"),
        )
        return df.select(
            "row", "lot", "range", _source_key("source")
        ), shares_df.filter("share > 0")
    int_weights = dict.fromkeys(weights, 0) | to_integer_weights(weights)
    pairs = F.arrays_zip(
        literal_array(int_weights, "string"),
        literal_array(int_weights.values(), _WIDE_DECIMAL_TYPE),
    )
    weights_df = df.sparkSession.range(1, numPartitions=1).select(F.inline(pairs))
    weights_df = weights_df.toDF("name", "share")
    df = df.join(F.broadcast(weights_df), F.col("source") == F.col("name"), "left")
    shares_df = weights_df.select(_source_key("name"), "share")
    return df.select("row", "lot", "range", _source_key("name")), shares_df.filter(
        "share > 0"
    )


def _source_key(source_col: str) -> Column:
    """Build a non-null key (`lane`) that sorts by source name, with nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1")
    ).alias("lane")


def _schedule_blocks(
    shares_df: DataFrame, counts_df: DataFrame, positions_df: DataFrame, block_size: int
) -> DataFrame:
    """Assign a `slot` to each source key's blocks, through its first incomplete one (`unfilled`)."""
    first_incomplete = _integer_divide(zero_if_null(F.sum("count")), block_size).alias(
        "unfilled"
    )
    sources_df = materialize(
        shares_df.join(counts_df, "lane", "left")
        .groupBy("lane", "share")
        .agg(first_incomplete)
    )
    block, share = F.col("block"), F.col("share")
    periods_needed = F.max((F.col("unfilled") + 1) / share.cast("double"))
    total_shares, num_periods = sources_df.agg(
        zero_if_null(F.sum(share)), zero_if_null(periods_needed)
    ).first()
    if float(total_shares) * num_periods >= 2**62:
        raise ValueError(
            "the weights are too far apart for slots to be numbered in 64 bits"
        )
    period = F.lit(str(total_shares)).cast(_WIDE_DECIMAL_TYPE)

    full_blocks_df = positions_df.filter(F.col("rank") % block_size == block_size - 1)
    next_blocks_df = full_blocks_df.select("lane", (block + 1).alias("block"))
    blocks_df = next_blocks_df.union(sources_df.select("lane", F.lit(0))).join(
        sources_df, "lane"
    )
    schedule_columns = {
        "weight": share.cast("double") / period.cast("double"),
        "release": _integer_divide(block * period, share),
        "deadline": _integer_divide((block + 1) * period + share - 1, share),
    }
    return assign_slots(blocks_df.withColumns(schedule_columns), tie="lane")


def _assign_positions(df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Match the n-th row of each (`lane`, `range`) group to its n-th position (`place`).

    Uses a union and window functions, because a join would shuffle the rows twice.
    """
    combined_df = df.unionByName(positions_df, allowMissingColumns=True).repartition(
        "lane", "range"
    )
    per_side_window = Window.partitionBy("lane", "range", F.col("lot").isNull())
    row_number = F.row_number().over(
        per_side_window.orderBy("place.rank", "lot", "row.doc_id")
    )
    position = F.first("place", ignorenulls=True).over(
        Window.partitionBy("lane", "range", "turn")
    )
    return (
        combined_df.withColumn("turn", row_number)
        .withColumn("place", position)
        .filter("lot IS NOT NULL")
    )


def _integer_divide(dividend: Column | str, divisor: Column | str | int) -> Column:
    return F.call_function(
        "div", dividend, F.lit(divisor) if isinstance(divisor, int) else divisor
    )

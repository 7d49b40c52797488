"""Tests for proportionate-fair scheduling against a sequential reference implementation."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from callmeter.llm import deadlines, mixing
from callmeter.llm.queries import source_mix
from callmeter.session import settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import read_input_rows, table


def make_corpus(spark, source_sizes: dict):
    return table(
        spark, "doc_id long, source string", enumerate(Counter(source_sizes).elements())
    )


def earliest_deadline_first(shares: dict[str, int], num_slots: int) -> list[str]:
    weights = {
        name: Fraction(share, sum(shares.values())) for name, share in shares.items()
    }
    counts, schedule = Counter(), []
    for slot in range(num_slots):
        released = [
            name for name in weights if math.floor(counts[name] / weights[name]) <= slot
        ]
        schedule.append(
            min(released, key=lambda n: (math.ceil((counts[n] + 1) / weights[n]), n))
        )
        counts[schedule[-1]] += 1
    return schedule


def max_deviation(stream: list[str], shares: dict) -> Fraction:
    counts = Counter()
    max_error = 0
    total = sum(shares.values())
    for length, source in enumerate(stream, 1):
        counts[source] += 1
        max_error = max(
            max_error,
            *(abs(counts[n] - Fraction(length * shares[n], total)) for n in shares),
        )
    return max_error


@pytest.mark.parametrize(
    ("shares", "block_size"),
    [
        ({"a": 5, "b": 3, "c": 2}, 1),
        # Without release times, the heavily weighted source would run many blocks ahead.
        ({"heavy": 13, **{f"light{n:02}": 1 for n in range(12)}}, 1),
        ({"a": 7, "b": 11, "c": 1}, 4),
    ],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, shares, block_size):
    docs = make_corpus(spark, dict.fromkeys(shares, 90))
    ids, stream = zip(*collect_rows(mixing.build_mixture(docs, shares, block_size)))
    *schedule, exhausted_source = earliest_deadline_first(
        shares, len(stream) // block_size + 1
    )
    assert list(stream) == [source for source in schedule for _ in range(block_size)]
    assert max_deviation(stream, shares) < block_size
    assert (
        len(set(ids)) == len(ids) and stream.count(exhausted_source) + block_size > 90
    )


def test_assigns_unique_slots_between_release_and_deadline(spark):
    docs = make_corpus(spark, {"hot": 700, "a": 40, "unnamed": 5, None: 5, "muted": 3})
    scheduled_df = mixing.schedule_documents(
        docs, {"hot": 0.5, "a": 0.3, None: 0.2, "muted": 0}
    )
    rows = collect_rows(
        scheduled_df.filter("source IS DISTINCT FROM 'muted'"),
        "release",
        "slot",
        "deadline",
    )
    assert len({slot for _, slot, _ in rows}) == 750
    assert all(release <= slot < deadline for release, slot, deadline in rows)
    assert (
        collect_rows(scheduled_df.filter("source = 'muted'"), "slot", "in_mixture")
        == [(None, False)] * 3
    )
    source_counts = dict(
        collect_rows(scheduled_df.filter("in_mixture").groupBy("source").count())
    )
    assert source_counts == {"hot": 27, "a": 16, "unnamed": 5, None: 5}


def test_schedule_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_corpus(spark, {"a": 200, "b": 100})
    weights = {"a": 2, "b": 1}
    baseline = collect_rows(mixing.build_mixture(docs, weights))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert (
            collect_rows(mixing.build_mixture(docs.repartition(7), weights)) == baseline
        )
    assert collect_rows(mixing.build_mixture(docs, weights, seed=1)) != baseline


def test_mixture_ends_at_first_slot_of_empty_weighted_source(spark):
    mixture_df = mixing.build_mixture(
        make_corpus(spark, {"a": 9, "other": 9}), {"a": 3, "absent": 1}
    )
    assert collect_rows(mixture_df, "source") == [("a",)] * 3


def test_converts_weights_to_smallest_integer_ratio():
    assert mixing.to_integer_weights({"a": 0.25, "b": 0.75}) == {"a": 1, "b": 3}
    assert mixing.to_integer_weights({"a": math.pi, "b": 1}) == {
        "a": 3141592653589793,
        "b": 10**15,
    }
    assert mixing.to_integer_weights({"a": 1, "b": 1e-9}) == {"a": 10**9, "b": 1}
    for invalid_weights in (
        {"a": -1},
        {"a": math.inf},
        {"a": math.nan},
        {"a": 1, "b": 1e-40},
    ):
        with pytest.raises(ValueError):
            mixing.to_integer_weights(invalid_weights)


def test_long_tail_sources_meet_quotas_and_deadlines(spark):
    tail_sizes = {f"tiny{n}": 1 + n % 3 for n in range(5000)}
    docs = make_corpus(spark, {"hot": 10_000, **tail_sizes})
    quotas = {"hot": 285, **tail_sizes}
    scheduled_df = mixing.schedule_documents(
        docs, mixing.compute_temperature_weights(docs)
    ).filter("in_mixture")
    num_slots = sum(quotas.values())
    rows = sorted(
        collect_rows(
            scheduled_df, "slot", "source", "source_rank", "release", "deadline"
        )
    )[:num_slots]
    assert Counter(row[1] for row in rows) == quotas
    for position, (slot, source, rank, release, deadline) in enumerate(rows):
        period = Fraction(num_slots, quotas[source])
        assert math.floor(rank * period) == release <= slot == position
        assert slot < deadline == math.ceil((rank + 1) * period)


def test_mixture_counts_and_target_weights_match_quotas(spark):
    tail_sizes = {f"small{n}": 3 for n in range(100)}
    docs = make_corpus(spark, {"hot": 11_900, **tail_sizes})
    quotas = {"hot": 4714, **tail_sizes}
    scheduled_df = mixing.schedule_documents(
        docs, mixing.compute_temperature_weights(docs)
    ).filter("in_mixture")
    assert Counter(collect_rows(scheduled_df, "source", "target_weight")) == {
        (source, quota / 5014): quota for source, quota in quotas.items()
    }


def test_distributed_schedule_matches_earliest_deadline_first(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "_LOCAL_BITS", 5)
    rng = random.Random(0)
    shares = {f"s{n}": rng.choice([1, 2, 3, 7, 19, 60]) for n in range(40)}
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stream = [
            source
            for _, source in collect_rows(
                mixing.build_mixture(make_corpus(spark, shares), shares)
            )
        ]
    assert stream == earliest_deadline_first(shares, sum(shares.values()))


def test_assigns_slots_to_rare_sources_in_large_corpus(spark):
    docs = make_corpus(spark, {"hot": 9000, "a": 500, "rare": 1, None: 1})
    weights = mixing.compute_temperature_weights(docs)
    assert dict(collect_rows(weights)) == {"hot": 7561, "a": 500, "rare": 1, None: 1}
    slots = {
        slot
        for (slot,) in collect_rows(mixing.schedule_documents(docs, weights), "slot")
    }
    assert len(slots - {None}) == 9502


def test_schedules_entire_sample_corpus(spark, data_dir):
    scheduled_df = source_mix(spark, data_dir)
    rows = read_input_rows(data_dir, "documents")
    assert_same_rows(
        scheduled_df.select(*rows[0]), [tuple(row.values()) for row in rows]
    )
    stream = [
        source
        for _, source in sorted(
            collect_rows(scheduled_df.filter("in_mixture"), "slot", "source")
        )
    ]
    assert max_deviation(stream, Counter(row["source"] for row in rows)) < 1

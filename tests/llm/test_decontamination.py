"""Tests for spaced-seed overlap detection, checked against a brute-force comparison of all windows."""

import random
import re
from itertools import combinations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from callmeter.llm import decontamination
from callmeter.llm.decontamination import (
    MASKS,
    SUBSTITUTIONS,
    WINDOW,
    drop_leaks,
    find_leaks,
)
from callmeter.llm.queries import benchmark_leaks
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_random_text,
    read_input_rows,
    table,
)


def make_benchmark_df(spark, texts):
    return table(spark, "item_id long, text string", enumerate(texts))


def detect_contamination_brute_force(texts: list[str], items: list[str]) -> list[bool]:
    def build_windows(text: str) -> np.ndarray:
        word_hashes = np.array(
            [hash(word) for word in re.findall(r"[^\W_]+", text.casefold())], int
        )
        return (
            sliding_window_view(word_hashes, WINDOW)
            if len(word_hashes) >= WINDOW
            else word_hashes[:0]
        )

    benchmark_windows = np.concatenate([build_windows(item) for item in items])
    return [
        any(
            (benchmark_windows != window).sum(axis=1).min() <= SUBSTITUTIONS
            for window in build_windows(text)
        )
        for text in texts
    ]


def test_masks_cover_all_allowed_substitution_patterns():
    for substituted_positions in combinations(range(WINDOW), SUBSTITUTIONS):
        assert any(
            all(
                symbol == "-" or start + offset not in substituted_positions
                for offset, symbol in enumerate(mask)
            )
            for mask in MASKS
            for start in range(WINDOW - len(mask) + 1)
        )


def test_randomly_edited_excerpts_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch
):
    rng = random.Random(0)
    items = [generate_random_text(n, 13 + n) for n in range(20)]
    texts = []
    for doc_id in range(400):
        excerpt = rng.choice(items).split()[rng.randrange(4) :][: rng.randint(11, 18)]
        for position in rng.sample(range(len(excerpt)), rng.randrange(5)):
            excerpt[position] = "changed"
        texts.append(
            " ".join(
                [
                    generate_random_text(-doc_id, doc_id % 3),
                    *excerpt,
                    generate_random_text(doc_id, doc_id % 2),
                ]
            )
        )
    expected = detect_contamination_brute_force(texts, items)
    assert 100 < sum(expected) < 300
    for filter_bits in (22, 1):
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
        leaks_df = find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
        assert_same_rows(leaks_df.select("doc_id", "contaminated"), enumerate(expected))


def test_locates_leaks_ignoring_case_and_punctuation(spark):
    item = generate_random_text(1, 30)
    short_item = generate_random_text(2, 9)
    chinese_item = "".join(map(chr, range(0x4E00, 0x4E14)))
    cases = {
        f"{generate_random_text(3, 70_000)} {item.upper().replace(' ', ' —\n')}": [
            (70_000, 70_029, 0),
            (70_000, 70_029, 1),
        ],
        f"{item} and {item}": [(0, 29, 0), (0, 29, 1), (31, 60, 0), (31, 60, 1)],
        f"say “{short_item}” now": [(1, 9, 2)],
        short_item.rpartition(" ")[0] + " changed": [(0, 8, 2)],
        short_item.rsplit(" ", 2)[0] + " changed twice": [],
        f"x{chinese_item}": [(1, 20, 3)],
        "too short": [],
    }
    benchmark_df = make_benchmark_df(
        spark, [item, item, short_item, chinese_item, "too short", None]
    )
    rows = collect_rows(
        find_leaks(documents(spark, cases), benchmark_df), "text", "leaks"
    )
    assert {
        text: [tuple(leak.values()) for leak in leaks] for text, leaks in rows
    } == cases


def test_substitution_tolerance_scales_with_short_item_length(spark):
    items = [
        generate_random_text(f"item {length}", length) for length in range(3, WINDOW)
    ]
    cases = []
    for item_id, words in enumerate(map(str.split, items)):
        cases.append((" ".join(words[:-1]), []))
        for num_substitutions in range(3):
            leaks = (
                [(2, len(words) + 1, item_id)]
                if num_substitutions <= (len(words) >= 7)
                else []
            )
            for positions in combinations(range(len(words)), num_substitutions):
                edited = (
                    "changed" if n in positions else word
                    for n, word in enumerate(words)
                )
                cases.append((f"they say {' '.join(edited)} today", leaks))
    leaks_df = find_leaks(
        documents(spark, dict(cases)), make_benchmark_df(spark, items)
    )
    rows = collect_rows(leaks_df, "text", "leaks")
    assert {
        text: [tuple(leak.values()) for leak in leaks] for text, leaks in rows
    } == dict(cases)


def test_reports_all_items_sharing_a_leaked_passage(spark):
    shared_passage = generate_random_text("shared", 60)
    benchmark_df = make_benchmark_df(
        spark,
        [
            f"{generate_random_text(n, n)} {shared_passage} {generate_random_text(-n, 5)}"
            for n in range(4)
        ],
    )
    contaminated_df = documents(spark, [" ".join(shared_passage.split()[20:40])])
    ((leaks,),) = collect_rows(find_leaks(contaminated_df, benchmark_df), "leaks")
    assert [tuple(leak.values()) for leak in leaks] == [(0, 19, n) for n in range(4)]


def test_does_not_match_across_document_boundaries(spark):
    words = generate_random_text(1, 20).split()
    docs = documents(spark, [" ".join(words[:10]), " ".join(words[10:])]).coalesce(1)
    assert drop_leaks(docs, make_benchmark_df(spark, [" ".join(words)])).count() == 2


def test_checks_rows_with_duplicate_or_null_ids_independently(spark):
    item = generate_random_text(1, 20)
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(1, item), (1, item), (1, "ok"), (None, item), (None, "ok")],
    )
    clean_df = drop_leaks(docs, make_benchmark_df(spark, [item]))
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "ok"), (None, "ok")])
    assert drop_leaks(docs, make_benchmark_df(spark, [])).count() == 5


def test_sample_corpus_contamination_matches_substring_search(spark, data_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(row["text"]) for row in read_input_rows(data_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_input_rows(data_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(collect_rows(benchmark_leaks(spark, data_dir), "doc_id", "contaminated"))
        == expected
    )

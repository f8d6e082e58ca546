import hashlib
import random
import re
from itertools import combinations

import pytest

from tarnhouse.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tarnhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tarnhouse.llm.workspace import Workspace
from tests.llm.support import (
    make_corpus,
    nulls_last,
    make_edge_case_rows,
    make_prose,
    tokenize_words,
)
from tests.support.checks import to_multiset, rows


def edited(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}-{pos}"
    return " ".join(words)


def test_exact_duplicates_match_full_text_comparison(spark):
    text = make_prose(1, 30)
    texts = [
        *(text[:length] for length in (15, 16, 17, 31, 32, 33, 48, 64, 64, 65, 96)),
        *("ab" * 8 * n_blocks for n_blocks in (1, 2, 2, 3, 4, 5)),
        *(
            "a" * 16 + "b" * 16,
            "b" * 16 + "a" * 16,
            "a b",
            "a \t\r\nb",
            "a\x0bb",
            " a b",
            "A b",
            "a\u00a0b",
        ),
        *[text[:100]] * 200,
    ]
    input_rows = [
        *enumerate(texts),
        (None, texts[0]),
        (3, texts[3]),
        (4, texts[5]),
        (900, None),
        (901, ""),
    ]
    normalized = [
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in input_rows
    ]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in normalized]
    groups = [
        [i for i, other in enumerate(normalized) if other == text]
        for text in normalized
    ]
    canonical_indices = [
        min(group, key=lambda i: nulls_last(input_rows[i][0])) for group in groups
    ]

    assert to_multiset(
        rows(exact_duplicates(make_corpus(spark, input_rows), block_bytes=16))
    ) == to_multiset(
        (
            input_rows[i][0],
            input_rows[canonical][0],
            len(groups[i]),
            i == canonical,
            digests[i],
        )
        for i, canonical in enumerate(canonical_indices)
    )


def test_drop_exact_duplicates_handles_edge_cases(spark):
    documents = make_corpus(spark, make_edge_case_rows())
    expected_dropped = {(9001, ""), (None, None), (None, make_prose(91, 60))}

    deduplicated = drop_exact_duplicates(documents, block_bytes=65_536)

    assert deduplicated.dtypes == documents.dtypes
    assert to_multiset(rows(deduplicated, "doc_id", "text")) == to_multiset(
        set(make_edge_case_rows()) - expected_dropped
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(3, 85), SimilarityConfig(5, 80, sketch_size=48)]
)
def test_near_duplicates_match_brute_force_jaccard(spark, likeness):
    passage = make_prose(2, 100)
    chain = [make_prose(3, 400)]
    while len(chain) < 12:
        chain.append(edited(chain[-1], len(chain), 7))
    texts = [
        *chain,
        *(edited(make_prose(4, 150), seed, 1 + seed % 5) for seed in range(300)),
        *(f"{passage} {make_prose(seed, seed % 30)}" for seed in range(100, 170)),
        *(edited(make_prose(5, 1500), seed, 10 + seed) for seed in range(20)),
        *("a b", "A  b", "b a", "a b a b a b", "b a b a b a b", "é", "É"),
    ]
    input_rows = [
        *zip(random.Random(0).sample(range(2000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    n = likeness.shingle_words
    shingles = [
        {
            tuple(words[start : start + n])
            for start in range(max(len(words) - n, 0) + 1)
            if words
        }
        for words in (tokenize_words(text) for _, text in input_rows)
    ]
    groups = [{i} for i in range(len(input_rows))]
    for left, right in combinations(range(len(input_rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= likeness.min_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            for i in (merged := groups[left] | groups[right]):
                groups[i] = merged
    canonical_indices = [
        min(group, key=lambda i: (nulls_last(input_rows[i][0]), i)) for group in groups
    ]

    result = near_duplicates(make_corpus(spark, input_rows), likeness)

    assert to_multiset(rows(result.drop("row_key"))) == to_multiset(
        (input_rows[i][0], len(shingles[i]), input_rows[canonical][0], i == canonical)
        for i, canonical in enumerate(canonical_indices)
    )


def test_drop_near_duplicates_drops_at_threshold_but_not_below(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    # The "a" pair shares 400 of 500 shingles, exactly the threshold. The "b" pair shares 399.
    texts = [
        make_numbered_text("a", 504),
        make_numbered_text("a", 404),
        make_numbered_text("b", 504),
        make_numbered_text("b", 403),
        "",
        "",
    ]
    documents = make_corpus(spark, [*enumerate(texts), (0, texts[0])])

    deduplicated = drop_near_duplicates(documents)

    assert deduplicated.dtypes == documents.dtypes
    assert rows(deduplicated, "doc_id") == [(0,), (2,), (3,), (4,), (5,)]


def make_near_duplicate(n_shared, variant_id, n_unique):
    return " ".join(
        [
            *(f"form{i}" for i in range(n_shared)),
            *(f"own{variant_id}-{i}" for i in range(n_unique)),
        ]
    )


def test_variants_just_below_threshold_avoid_all_pairs_comparison(spark, monkeypatch):
    # Any two of the first 400 texts share 398 of 470 shingles. The last ten are near-duplicates of the first ten.
    texts = [make_near_duplicate(400, i, 36) for i in range(400)]
    texts += [f"{text} again" for text in texts[:10]]
    original_store, pair_counts = Workspace.store, []

    def store_and_count_pairs(workspace, df):
        stored = original_store(workspace, df)
        if {"node", "other"} <= set(stored.columns):
            pair_counts.append(stored.count())
        return stored

    monkeypatch.setattr(Workspace, "store", store_and_count_pairs)
    result = near_duplicates(
        make_corpus(spark, list(enumerate(texts))), SimilarityConfig(3, 85)
    )

    assert rows(result, "doc_id", "component_id") == [
        (doc_id, doc_id % 400) for doc_id in range(410)
    ]
    assert 10 <= max(pair_counts) <= 2 * len(texts)


def test_variants_match_at_threshold_without_matching_their_representative(spark):
    # All texts share 340 shingles. Suffixes of 20 and 40 words give a union of 400; 41 words misses the threshold.
    texts = [
        make_near_duplicate(342, i, 20 if i == 0 else 40 + i % 2) for i in range(600)
    ]
    # These are the most representative texts, but they are near-duplicates only of each other.
    texts += [f"{make_near_duplicate(342, 'popular', 40)} last{i}" for i in range(900)]

    result = near_duplicates(
        make_corpus(spark, list(enumerate(texts))), SimilarityConfig(3, 85)
    )

    assert rows(result, "doc_id", "component_id") == [
        (n, n * (n % 2) if n < 600 else 600) for n in range(1500)
    ]


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_duplicate_detection_handles_empty_input(spark, operator):
    assert rows(operator(make_corpus(spark, []))) == []

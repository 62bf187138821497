"""Tests that the grouped prefix-filter join finds exactly the same pairs as an all-pairs Jaccard comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from hearthline.llm import jaccard_join, queries, statements
from hearthline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_documents,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    blank_separated,
    make_documents_df,
    make_random_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_classes(texts: list[str], similarity: SimilarityConfig) -> list[tuple]:
    shingle_size = similarity.shingle_words
    threshold = Fraction(str(similarity.threshold))
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(blank_separated, texts)
    ]
    component_ids, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[i] and len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold * len(shingle_sets[i] | shingle_sets[j]):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, degrees)
    )


def make_overlapping_texts() -> list[str]:
    """Generate a large near-duplicate cluster, edit chains, texts sharing a passage, and short small-vocabulary texts."""
    rng = random.Random(0)

    def apply_random_edit(text: str) -> str:
        words = text.split()
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = make_random_text(
            rng.randrange(30), rng.randint(0, 2)
        ).split()
        return " ".join(words)

    texts = [apply_random_edit(make_random_text(100, 90)) for _ in range(80)]
    for seed in range(101, 109):
        texts.append(make_random_text(seed, rng.randint(30, 150)))
        for _ in range(12):
            texts.append(apply_random_edit(texts[-1]))
    texts += [
        f"{make_random_text(110, 60)} {make_random_text(seed, rng.randint(1, 25))}"
        for seed in range(200, 240)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.near_duplicate_classes(spark, corpus),
        run_sql(statements.NEAR_DUPLICATE_CLASSES_SQL, corpus),
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, block_sets=7),
        SimilarityConfig(),
        SimilarityConfig(1, 0.5, 40),
    ],
)
def test_matches_brute_force_regardless_of_tile_size(spark, similarity):
    texts = make_overlapping_texts()
    assert_same_rows(
        find_similar_documents(make_documents_df(spark, enumerate(texts)), similarity),
        brute_force_classes(texts, similarity),
    )


def test_skipping_already_connected_sets_preserves_components(spark):
    texts = make_overlapping_texts()
    similarity = SimilarityConfig(3, 0.9, block_sets=4)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, enumerate(texts)), similarity
    ).select("doc_id")
    assert_same_rows(
        deduplicated_df,
        list(
            {
                (component_id,)
                for _, _, component_id, _ in brute_force_classes(texts, similarity)
            }
        ),
    )


def test_large_cluster_needs_few_tile_verifications(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"{make_random_text(0, 80)} {doc_id}") for doc_id in range(600)],
    )
    tile_count = spark.sparkContext.accumulator(0)

    def verify_tile_spy(tile, similarity, verify=jaccard_join._verify_tile):
        tile_count.add(1)
        return verify(tile, similarity)

    with patch.object(jaccard_join, "_verify_tile", verify_tile_spy):
        assert_same_rows(
            drop_near_duplicates(docs_df, SimilarityConfig(block_sets=16)).select(
                "doc_id"
            ),
            [(0,)],
        )
    assert 0 < tile_count.value <= 2 * 600 / 16


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    def make_sequence_text(count: int, start: int = 0) -> str:
        return " ".join(map(str, range(start, start + count)))

    # With 5-word shingles, these texts have 16, 20 and 25 shingles, then 19 and 24, then 2 each.
    rows = [
        (3, make_sequence_text(20)),
        (None, make_sequence_text(24)),
        (2, make_sequence_text(29)),
        (4, make_sequence_text(23, 50)),
        (5, make_sequence_text(28, 50)),
    ]
    rows += [
        (6, make_sequence_text(6, 100)),
        (6, make_sequence_text(6, 100)),
        (6, make_sequence_text(6, 200)),
        (7, None),
        (8, ""),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(2,), (4,), (5,), (6,), (6,), (7,), (8,), (9,)],
    )
    assert_conflicting_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("arguments", [(0, 0.5), (3, 0), (3, 1.1)])
def test_rejects_invalid_config(arguments):
    with pytest.raises(ValueError):
        SimilarityConfig(*arguments)

"""Tests for rule-based and weakly supervised PII detection. All names, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from hearthline.llm import queries
from hearthline.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    fit_span_model,
    redact_spans,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_random_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import get_executed_plan


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_matches_reference_rules(spark, data_dir: str) -> None:
    result_df = queries.personal_data_spans(spark, data_dir)
    for row, (doc_id, text) in zip(
        result_df.collect(),
        read_rows(data_dir, "documents", "doc_id", "text"),
        strict=True,
    ):
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        spans = sum(spans_by_type, [])
        assert row[:-1] == (
            doc_id,
            *map(len, spans_by_type),
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ), text
        assert set(spans) <= set(row.spans.split(","))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))


def test_rule_based_spans_match_reference_rules(spark, corpus):
    assert_matches_reference_rules(spark, corpus)


def test_handles_adjacent_overlapping_and_near_miss_matches(spark, tmp_path):
    rng = random.Random(0)
    fragments = [*"@@..--+ ()_%\né😀019", "a@b.c", "x.y", "1.2.3.4", "256", "0255."]
    fragments += ["+1 (555) 010-0199", "4111 1111 1111 1111"]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 12, 40, 3000])))
        for _ in range(200)
    ]
    assert_matches_reference_rules(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )


def test_long_repetitive_inputs_avoid_quadratic_time_and_stack_overflow(
    spark, tmp_path
):
    texts = [
        "a" * 10**6 + " a@b.c",
        "1" * 10**6,
        "a@b" + ".c" * 10**5,
        "+1" + " " * 10**6,
    ]
    texts += ["1.2.3.4 " * 20_000, "Ab " * 30_000]
    results = queries.personal_data_spans(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    ).collect()
    assert [(row.n_email, row.n_ip) for row in results] == [
        (1, 0),
        (0, 0),
        (1, 0),
        (0, 0),
        (0, 20_000),
        (0, 0),
    ]
    assert f"ip:{8 * 19_999}:{8 * 20_000 - 1}" in results[4].spans


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.75, 0.85, 0.9])
    true_labels = np.where(rng.random((100_000, 1)) < 0.4, 1, -1)
    votes = np.where(
        rng.random((100_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((100_000, 4)) < 0.7)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(vote_patterns, counts) == pytest.approx(
        reliabilities, abs=0.01
    )


def test_weak_supervision_detects_spans_missed_by_rules(spark):
    cases = {
        "Dear Quorvin Tashel, hello": "Dear [name], hello",
        "we met Maria Velsk 😀 at 12 Harrow Lane today": "we met [name] 😀 at [address] today",
        "call (415) 555-0134 or +1 415 555 0134 0": "call [local_phone] or [phone]",
        "ssn: 219-09-9999, not 000-12-3456": "ssn: [national_id], not 000-12-3456",
        'token = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'token = "[secret]"',
        "my visa card 4539 1488 0343 6468 was mistyped": "my visa card [card] was mistyped",
        "commit a1b2c3d4e5f6a7b8c9d0e1f2, order 1234 5678, version 1.2.3.400": None,
        "under the General Public License, Blah Blah, in 1999": None,
        "": None,
    }
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(cases)))
    result_df = detect_pii(docs_df, fit_span_model(docs_df))
    redacted = dict(
        result_df.select("text", redact_spans(col("text"), col("pii_spans"))).collect()
    )
    assert redacted == {text: expected or text for text, expected in cases.items()}
    assert_conflicting_columns_preserved(result_df)


def test_classifier_learns_contexts_not_covered_by_labelers(spark):
    surnames = [word.title() + "son" for word in make_random_text(0, 60).split()]
    texts = [f"patient Maria {name} complained" for name in surnames] + [
        f"visit New {name} soon" for name in surnames
    ]
    model = fit_span_model(make_documents_df(spark, enumerate(texts)))
    eval_df = make_documents_df(
        spark,
        enumerate(["patient Quorvin Tashel complained", "visit Quorvin Tashel soon"]),
    )
    assert [len(row.pii_spans) for row in detect_pii(eval_df, model).collect()] == [
        1,
        0,
    ]

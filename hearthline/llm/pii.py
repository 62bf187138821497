"""PII detection without labelled examples, using weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them (see `pii_labelers`).
Expectation-maximisation estimates each labeler's reliability from their agreement across the corpus. The weighted
votes then serve as soft labels for a logistic classifier, which also uses a span's shape and neighbouring words, and
so can classify spans on which every labeler abstains.

All text and span processing uses built-in Spark functions. Only vote pattern counts and a bounded sample of feature
indices are collected to the driver, to fit the two small models.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode_outer,
    flatten,
    format_string,
    get,
    least,
    left,
    length,
    lit,
    lower,
    mask,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from hearthline.llm.adam import Adam
from hearthline.llm.frames import bind_once, array_literal, uniform
from hearthline.llm.pii_labelers import find_candidate_spans, is_rule_confirmed, votes
from hearthline.session import materialize

_NUM_FEATURES = 2**13
_PRIOR_LOG_ODDS = (
    -0.5
)  # a candidate with no positive votes is more likely not to be PII
_ASSUMED_RELIABILITY, _ASSUMED_VOTES = 0.8, 20
_RELIABILITY_BOUNDS = (
    0.7,
    0.98,
)  # labelers are designed to be better than chance, but none is perfect
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's accuracy when it does not abstain, and the classifier weight for each hashed feature."""

    reliabilities: dict[str, float]
    weights: np.ndarray


def fit_span_model(docs: DataFrame, max_samples: int = 50_000) -> SpanModel:
    """Estimate labeler reliabilities from all candidates in `docs`, and train the classifier on up to `max_samples`.

    The sample is stratified evenly by kind and vote pattern, so rare combinations are learnt too. If there are no
    candidates, the model uses only the votes and weights all labelers equally.
    """
    span = col("span")
    labeler_names = list(votes(span))
    spans_df = docs.select(
        xxhash64("doc_id").alias("origin"),
        explode_outer(_candidate_spans()).alias("span"),
    )
    spans_df = spans_df.filter(span.isNotNull()).select(
        span["kind"].alias("kind"),
        _labeler_votes(span).alias("votes"),
        _hashed_features(span).alias("features"),
        uniform("origin", "span").alias("draw"),
    )
    spans_df = materialize(spans_df)
    strata_df = materialize(
        spans_df.groupBy("kind", "votes").count()
    )  # at most 3 ** len(labeler_names) rows per kind
    strata = sorted(strata_df.collect())
    reliabilities = estimate_reliabilities(
        np.reshape([row.votes for row in strata], (-1, len(labeler_names))),
        np.array([row["count"] for row in strata]),
    )

    stratum_quota = max_samples / max(len(strata), 1)
    sampled_df = spans_df.join(broadcast(strata_df), ["kind", "votes"]).filter(
        col("draw") * col("count") < stratum_quota
    )
    sample = (
        sampled_df.groupBy("votes", "features")
        .count()
        .orderBy(uniform("votes", "features"))
        .take(max_samples)
    )
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist())),
        _fit_classifier(sample, reliabilities),
    )


def detect_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = 0.5
) -> DataFrame:
    """Add `pii_spans`: structs of `kind`, `start`, `end`, `probability` and `certain`, ordered by kind and start.

    A span is reported if the rule for its kind confirms it (`certain`) or its probability is at least
    `min_probability`. Offsets are in code points and end-exclusive; spans of different kinds may overlap. Null and
    empty texts have no spans. Each row's result depends only on its own text.
    """
    feature_weights = array_literal(model.weights, "double")
    labeler_weights = array_literal(
        _log_odds(np.array(list(model.reliabilities.values()))), "double"
    )

    def score_span(span: Column) -> Column:
        weighted_votes = zip_with(
            _labeler_votes(span), labeler_weights, lambda vote, weight: vote * weight
        )
        terms = concat(
            weighted_votes,
            transform(_hashed_features(span), lambda feature: feature_weights[feature]),
        )
        log_odds = aggregate(terms, lit(_PRIOR_LOG_ODDS), lambda acc, term: acc + term)
        probability = (1 / (1 + exp(-log_odds))).alias("probability")
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return struct(
            *span_fields, probability, is_rule_confirmed(span).alias("certain")
        )

    spans = transform(_candidate_spans(), score_span)
    return docs.withColumn(
        "pii_spans",
        F.filter(spans, lambda s: s["certain"] | (s["probability"] >= min_probability)),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Adjacent or overlapping spans merge under the first one's kind."""

    def redact_chars(chars: Column) -> Column:
        retained_positions = array_except(
            transform(chars, lambda _, pos: pos.cast("long")),
            flatten(
                transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
            ),
        )
        retained_chars = transform(
            retained_positions,
            lambda pos: _text_segment_struct(pos, chars[pos.cast("int")], False),
        )
        labels = transform(
            spans,
            lambda span: _text_segment_struct(
                span["start"], format_string("[%s]", span["kind"]), True
            ),
        )
        return bind_once(
            sort_array(concat(retained_chars, labels)), collapse_labels_and_join
        )

    def collapse_labels_and_join(segments: Column) -> Column:
        def should_keep(segment: Column, index: Column) -> Column:
            return ~(
                segment["is_label"]
                & get(segments, index - 1)["is_label"].eqNullSafe(True)
            )

        return array_join(F.filter(segments, should_keep)["text"], "")

    return when(size(spans) > 0, bind_once(split(text, ""), redact_chars)).otherwise(
        text
    )


def estimate_reliabilities(vote_patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation over the counts of vote patterns (1, -1 or 0)."""
    reliabilities = np.full(vote_patterns.shape[1], _ASSUMED_RELIABILITY)
    while True:
        pii_probs = _posterior(vote_patterns, reliabilities)[:, None]
        expected_correct = counts @ (
            pii_probs * (vote_patterns > 0) + (1 - pii_probs) * (vote_patterns < 0)
        )
        estimates = (expected_correct + _ASSUMED_RELIABILITY * _ASSUMED_VOTES) / (
            counts @ (vote_patterns != 0) + _ASSUMED_VOTES
        )
        previous = reliabilities
        reliabilities = estimates.clip(*_RELIABILITY_BOUNDS)
        if np.abs(reliabilities - previous).max() < 1e-6:
            return reliabilities


def _fit_classifier(sample: list, reliabilities: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to the soft labels of the spans that received at least one vote.

    Votes are excluded from the features to force the classifier to learn other signals. Inference uses both.
    """
    labelled_rows = [row for row in sample if any(row.votes)]
    optimizer = Adam({"weights": np.zeros(_NUM_FEATURES)}, rate=0.05)
    if labelled_rows:
        features = np.array([row.features for row in labelled_rows])
        counts = np.array([row["count"] for row in labelled_rows])
        labels = _posterior(
            np.array([row.votes for row in labelled_rows]), reliabilities
        )
        weights = optimizer.weights["weights"]
        for optimizer.rate in np.linspace(optimizer.rate, 0, 300):
            errors = counts * (
                _sigmoid(_PRIOR_LOG_ODDS + weights[features].sum(axis=1)) - labels
            )
            gradient = np.bincount(
                features.ravel(), errors.repeat(features.shape[1]), _NUM_FEATURES
            )
            optimizer.step({"weights": gradient + _L2_PENALTY * weights})
    return optimizer.weights["weights"].round(4)


def _candidate_spans() -> Column:
    return find_candidate_spans(coalesce("text", lit("")))


def _labeler_votes(span: Column) -> Column:
    return array(*votes(span).values())


def _hashed_features(span: Column) -> Column:
    """Hash the span's kind, alone and crossed with each of its length, shape, prefix and neighbouring words."""
    value = span["value"]
    raw_features = [
        lit(""),
        least(length(value), lit(64)),
        regexp_replace(mask(value), r"(.)\1++", "$1"),
        left(value, lit(4)),
        lower(regexp_extract(span["before"], r"(\p{L}+)\P{L}*\z", 1)),
        lower(regexp_extract(span["after"], r"\p{L}+", 0)),
    ]
    hashes = (
        F.hash(span["kind"], lit(index), feature)
        for index, feature in enumerate(raw_features)
    )
    return array(*(pmod(hashed, lit(_NUM_FEATURES)) for hashed in hashes))


def _text_segment_struct(position: Column, text: Column, is_label: bool) -> Column:
    return struct(
        position.alias("place"), text.alias("text"), lit(is_label).alias("is_label")
    )


def _posterior(vote_patterns: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(_PRIOR_LOG_ODDS + vote_patterns @ _log_odds(reliabilities))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))

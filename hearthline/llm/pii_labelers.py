"""Spark expressions for extracting candidate PII spans, and the weak labelers that vote on them.

A candidate is a struct of `kind`, `start`, `end`, the matched `value`, and the context `before` and `after` it. The
patterns use possessive quantifiers and match only from the start of a run of characters, so they take linear time and
constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    coalesce,
    element_at,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from hearthline.llm.frames import bind_once

# PII kinds that a rule can validate. A match that passes `is_rule_confirmed` is always reported.
RULE_BASED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# PII kinds for which a pattern match alone is inconclusive.
HEURISTIC_PATTERNS = {
    "local_phone": r"(?<![\w+.)-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    "national_id": r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "address": r"[0-9](?<!\w.)[0-9]{0,4} (?:\p{Lu}\p{L}++ ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
    "secret": r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
    "name": r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!\b(?:Dear|Hello|Hi|Contact|Call|The|Mrs?|Ms|Dr))(?: \p{Lu}\p{Ll}++){1,2}",
}
PII_PATTERNS = RULE_BASED_PATTERNS | HEURISTIC_PATTERNS

# Gazetteers: patterns typical of real values of each kind, and patterns that mark a value as non-PII.
_KNOWN_VALUE_PATTERNS = {
    "email": r"(?i)@(gmail|yahoo|outlook|hotmail|icloud|proton|gmx|mail)|\.(com|org|net|edu|gov|de|fr|es|uk)$",
    "card": r"^(4|5[1-5]|3[47]|6011)([ -]?[0-9]){12,15}$",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])([ ().-]{0,3}[0-9]){6,12}$",
    "local_phone": r"^\(?[2-9][0-9]{2}\D+[2-9]",
    "secret": r"^(AKIA|ghp_|gho_|sk-|sk_live_|xox[bp]-|AIza)",
    "name": (
        "^(Ahmed|Alice|Ana|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elena|Elizabeth|Emma|Fatima|Hans|James|Jane|"
        "Jean|Jennifer|John|José|Juan|Julia|Laura|Linda|Luis|Maria|María|Marie|Mary|Michael|Mohammed|Olga|Paul|Peter|"
        "Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William) "
    ),
}
_NON_PII_PATTERNS = {
    "email": r"(?i)^(no-?reply|info|support)@|@example\.(com|org|net)$",
    "ip": r"^(0|10|127|192\.168|255)\.",
    "card": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^97[89]",
    "local_phone": r"^\(?8(00|66|77|88)",
    "name": (
        r"\b(Apache|Commons|Company|Copyright|Foundation|General|Inc|License|New|North|Policy|Public|Reserved|Rights|"
        r"Service|South|States|Street|Avenue|Road|Terms|United|University|Version)\b"
    ),
}

# Context cues: words directly before a span that indicate PII of a given kind, or indicate that it is not PII.
_PHONE_CUES = "call|phone|tel|mobile|fax|telefon|téléphone|teléfono"
_POSITIVE_CUES = {
    "email": "e-?mail|contact|write|from|to",
    "ip": "ip|host|client|address|login",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "national_id": "ssn|social security|taxpayer",
    "address": "lives?|address|resides?|ship to|deliver",
    "secret": "token|key|secret|password|bearer",
    "name": "mrs?|ms|dr|prof|dear|hello|hi|name|signed|contact|regards|herr|frau|madame|monsieur|señora?",
}
_NEGATIVE_CUES = "version|release|isbn|order|invoice|serial|section|page|commit|checksum|sha[0-9]*|licensed under"

_CONTEXT_CHARS = 32
_CUMSUM_BLOCK_SIZE = 64


def find_candidate_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches, kind by kind. Offsets are in code points and end-exclusive."""

    def match_all_kinds(has_digit: Column) -> Column:
        prefilters = {"email": text.contains("@"), "name": lit(True)}
        matches = [
            when(prefilters.get(kind, has_digit), _find_matches(text, kind))
            for kind in PII_PATTERNS
        ]
        return flatten(array_compact(array(matches)))

    return bind_once(text.rlike("[0-9]"), match_all_kinds)


def is_rule_confirmed(span: Column) -> Column:
    """Check whether a rule confirms the span: any email, IP octets up to 255, Luhn checksum, or phone number length."""
    value = span["value"]
    digits = regexp_replace(value, "[^0-9]", "")
    rules = {
        "email": lit(True),
        "ip": forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255),
        "card": when(length(digits).between(13, 19), bind_once(digits, _passes_luhn)),
        "phone": length(digits).between(9, 15),
    }
    return _dispatch_by_kind(span, rules)


def votes(span: Column) -> dict[str, Column]:
    """Return each labeler's vote: 1 for PII, -1 for non-PII, 0 to abstain."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    format_checks = {
        "local_phone": ~value.rlike(r"^\(?[01]"),
        "national_id": ~value.rlike("^(000|666|9)|-00-|-0000"),
        "address": lit(True),
    }
    is_repetitive = value.rlike(r"(?:^| )(\S++) \1(?: |$)|^\W?(\w)(?:\W?\2){5}")
    cue_checks = {
        kind: before.rlike(_build_preceding_cue_pattern(words))
        for kind, words in _POSITIVE_CUES.items()
    }
    has_format_check = span["kind"].isin(*RULE_BASED_PATTERNS, *format_checks)
    is_fragment = before.rlike(r"(\w|[0-9][.,)] ?|\()\z") | after.rlike(
        r"^(\w|[.,][0-9])"
    )
    return {
        "regex_form": _vote(
            is_rule_confirmed(span) | _dispatch_by_kind(span, format_checks),
            has_format_check,
        ),
        "regex_filler": _vote(lit(False), is_repetitive | (length(value) < 7)),
        "gazetteer": _vote(
            _matches_gazetteer(span, _KNOWN_VALUE_PATTERNS)
            & ~_matches_gazetteer(span, _NON_PII_PATTERNS),
            _matches_gazetteer(span, _NON_PII_PATTERNS),
        ),
        "context_cue": _vote(
            _dispatch_by_kind(span, cue_checks),
            before.rlike(_build_preceding_cue_pattern(_NEGATIVE_CUES)),
        ),
        "context_fragment": _vote(lit(False), is_fragment),
    }


def _find_matches(text: Column, kind: str) -> Column:
    """Return the candidates of one kind, or null if none. Offsets are cumulative sums of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            matches,
            lambda value, index: (length(gaps[index]) + length(value)).cast("long"),
        )
        return transform(bind_once(offset_deltas, _cumulative_sum), build_span)

    def locate_matches(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            bind_once(
                split(text, PII_PATTERNS[kind]), lambda gaps: build_spans(matches, gaps)
            ),
        )

    return bind_once(
        regexp_extract_all(text, lit(PII_PATTERNS[kind]), 0), locate_matches
    )


def _cumulative_sum(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty array, computed in blocks because every append copies the array."""

    def append_sum(acc: Column, value: Column) -> Column:
        return array_append(acc, element_at(acc, -1) + value)

    def scan_block(initial: Column, block_index: Column) -> Column:
        block = F.slice(
            numbers, block_index * _CUMSUM_BLOCK_SIZE + 1, _CUMSUM_BLOCK_SIZE
        )
        return F.slice(
            aggregate(block, array(initial), append_sum), 2, _CUMSUM_BLOCK_SIZE
        )

    zero = lit(0).cast("long")
    zeros = array_repeat(
        zero, ((size(numbers) - 1) / _CUMSUM_BLOCK_SIZE).cast("int")
    )  # one per block except the last
    block_totals = transform(
        zeros,
        lambda initial, block_index: element_at(scan_block(initial, block_index), -1),
    )
    return flatten(
        transform(aggregate(block_totals, array(zero), append_sum), scan_block)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _dispatch_by_kind(span: Column, predicates: dict[str, Column]) -> Column:
    """Evaluate the predicate for the span's kind, defaulting to false if there is none."""
    return coalesce(
        *(
            when(span["kind"] == kind, predicate)
            for kind, predicate in predicates.items()
        ),
        lit(False),
    )


def _matches_gazetteer(span: Column, gazetteer: dict[str, str]) -> Column:
    return _dispatch_by_kind(
        span,
        {kind: span["value"].rlike(pattern) for kind, pattern in gazetteer.items()},
    )


def _build_preceding_cue_pattern(cue_words: str) -> str:
    """Build a regex matching one of `cue_words` at the end of a text, optionally followed by filler words."""
    return rf"(?iu)(?<!\p{{L}})({cue_words})(\W+(is|at|me|on|no|number))*\W*\z"


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_positive, 1).when(is_negative, -1).otherwise(0)

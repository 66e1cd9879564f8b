"""Detect and redact PII with weak supervision, using only column expressions.

Email and IP addresses, card numbers and international phone numbers are detected by rules. In the
remaining text, loose patterns find candidate names, street addresses, secrets and other numbers,
and regex, gazetteer and context labelers vote on each. ``fit_span_models`` estimates each labeler's
accuracy from the votes across a corpus, and trains the classifier that makes the final prediction.

Spans are detected row by row, so no text is ever shuffled.
"""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.personal_kinds import (
    UNAMBIGUOUS_KINDS,
    AMBIGUOUS_KINDS,
    NON_PII_CUES,
    NON_PII_WORDS,
    PIIKind,
)
from adfunnel.llm.spans import (
    Combine,
    let,
    find_matches,
    replace_spans,
    sanitize_text,
    with_slicer,
)
from adfunnel.llm.weak_labels import VoteModel, fit_vote_model

CONTEXT_CHARS = 48
# Allow punctuation and up to two short words between a cue and its span.
CUE_SUFFIX_PATTERN = (
    r"(?![\p{L}\p{N}])(?:[^\p{L}\p{N}]{1,3}\p{Ll}{1,7}){0,2}[^\p{L}\p{N}]{0,6}$"
)
PLACEHOLDER_PATTERN = r"(\w)\1{7}|1234567|^(\p{L}+) \2(?!\p{L})"


def _dispatch_by_kind(
    labeler: Callable[[Column, PIIKind], Column | None],
) -> Callable[[Column], Column]:
    """Wrap a kind-specific labeler to accept any span, abstaining on unsupported kinds."""

    def vote(span: Column) -> Column:
        result = F.lit(0)
        for kind in AMBIGUOUS_KINDS:
            if (kind_vote := labeler(span, kind)) is not None:
                result = F.when(span["kind"] == kind.name, kind_vote).otherwise(result)
        return result

    return vote


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return F.when(condition, if_true).otherwise(if_false)


def _follows_cue(span: Column, cue: str) -> Column:
    return span["before"].rlike(rf"(?<!\p{{L}})(?iu:{cue}){CUE_SUFFIX_PATTERN}")


@_dispatch_by_kind
def _label_by_format(span: Column, kind: PIIKind) -> Column | None:
    return kind.usual_form and _vote(
        span["value"].rlike(f"^(?:{kind.usual_form})$"), 1, -1
    )


@_dispatch_by_kind
def _label_by_checksum(span: Column, kind: PIIKind) -> Column | None:
    return kind.check and _vote(kind.check(span["value"]), 1, -1)


def _label_by_placeholder(span: Column) -> Column:
    return _vote(span["value"].rlike(PLACEHOLDER_PATTERN), -1)


@_dispatch_by_kind
def _label_by_prefix(span: Column, kind: PIIKind) -> Column | None:
    return kind.known_start and _vote(span["value"].rlike(f"^{kind.known_start}"), 1)


@_dispatch_by_kind
def _label_by_suffix(span: Column, kind: PIIKind) -> Column | None:
    return kind.known_end and _vote(span["value"].rlike(f"{kind.known_end}$"), 1)


def _label_by_non_pii_word(span: Column) -> Column:
    return _vote(span["value"].rlike(rf"(?<!\p{{L}}){NON_PII_WORDS}(?!\p{{L}})"), -1)


@_dispatch_by_kind
def _label_by_cue(span: Column, kind: PIIKind) -> Column | None:
    return kind.cue and _vote(_follows_cue(span, kind.cue), 1)


def _label_by_non_pii_cue(span: Column) -> Column:
    return _vote(_follows_cue(span, NON_PII_CUES), -1)


# Regex, gazetteer and context labelers, each mapped to its prior accuracy.
LABELERS = {
    _label_by_format: 0.8,
    _label_by_checksum: 0.99,
    _label_by_placeholder: 0.9,
    _label_by_prefix: 0.7,
    _label_by_suffix: 0.8,
    _label_by_non_pii_word: 0.98,
    _label_by_cue: 0.9,
    _label_by_non_pii_cue: 0.98,
}

# Binary classifier features, each defined by a span field and a regex to match against it.
FEATURES = {
    "assigned": ("before", r"[:=]\s*[\"']?$"),
    "starts_sentence": ("before", r"(?:^|[.!?\n])\s*$"),
    "follows_number": ("before", r"[0-9]\W?$"),
    "long": ("value", r"^.{24}"),
    "many_parts": ("value", r"[ .-].*[ .-]"),
    "has_lower_case": ("value", r"\p{Ll}"),
}


def fit_span_models(docs: DataFrame, text: str = "text") -> dict[str, VoteModel]:
    """Fit one model per ambiguous PII kind on all candidate spans. No labels are needed.

    Spark counts the candidates by kind, votes and features. Only those counts are collected to
    the driver, at most 300,000 rows. A kind with no candidates keeps its prior model.
    """
    candidates = _with_candidates(docs, text).select(F.inline_outer("doubtful"))
    counts = sorted(
        candidates.groupBy("kind", "votes", "features").count().dropna().collect()
    )
    models = {}
    for kind in AMBIGUOUS_KINDS:
        rows = [row for row in counts if row.kind == kind.name]
        models[kind.name] = fit_vote_model(
            np.reshape([row.features for row in rows], (-1, len(FEATURES))),
            np.reshape([row.votes for row in rows], (-1, len(LABELERS))),
            np.array([row["count"] for row in rows], float),
            list(LABELERS.values()),
        )
    return models


def with_pii_spans(
    docs: DataFrame, models: Mapping[str, VoteModel], text: str = "text"
) -> DataFrame:
    """Add a ``spans`` array of structs with ``start``, ``end``, ``kind`` and a ``certain`` flag.

    Offsets are in code points, and the end is exclusive. Spans are ordered by kind, as listed in
    ``personal_kinds``, then by start. Rule-based (``certain``) spans of different kinds may
    overlap; other spans never do. Null and empty texts have no spans, and rows are processed
    independently.
    """
    rows = _with_spans(docs, models, text)
    passthrough_cols = [
        F.col("doc")[name].alias(name) for name in docs.drop("spans").columns
    ]
    return rows.select(*passthrough_cols, "spans")


def redact(
    docs: DataFrame,
    models: Mapping[str, VoteModel],
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each PII span in the text with a tag such as ``[EMAIL]``, keeping every row.

    If ``length`` names a column, it is set to the length of the redacted text. Rows without
    spans are unchanged, including their nulls.
    """

    def build_tag(span: Column, _: Column) -> Column:
        return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))

    redacted = F.when(
        F.size("spans") > 0, replace_spans(F.col("text"), F.col("spans"), build_tag)
    )
    updates = {text: F.col("scrubbed"), length: F.length("scrubbed")}
    columns = [
        F.coalesce(updates.get(x, F.lit(None)), F.col("doc")[x]) for x in docs.columns
    ]
    rows = _with_spans(docs, models, text).withColumn("scrubbed", redacted)
    return rows.select(columns).toDF(*docs.columns)


def _with_spans(
    docs: DataFrame, models: Mapping[str, VoteModel], text: str
) -> DataFrame:
    def predict_spans(kind: PIIKind) -> Column:
        candidates = F.filter("doubtful", lambda span: span["kind"] == kind.name)
        positives = F.filter(
            candidates,
            lambda x: models[kind.name].log_odds(x["features"], x["votes"]) > 0,
        )
        return _as_spans(positives, kind)

    spans = F.concat("certain", *map(predict_spans, AMBIGUOUS_KINDS))
    return _with_candidates(docs, text).withColumn("spans", spans)


def _as_spans(matches: Column, kind: PIIKind) -> Column:
    kind_name = F.lit(kind.name).alias("kind")
    is_certain = F.lit(kind in UNAMBIGUOUS_KINDS).alias("certain")
    return F.transform(
        matches,
        lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"), kind_name, is_certain
        ),
    )


def _with_candidates(docs: DataFrame, text: str) -> DataFrame:
    """Find rule-based spans (``certain``) and ambiguous candidates (``doubtful``) in each row.

    The result also holds the original row as ``doc`` and its sanitised ``text``.
    """

    def find_valid_spans(kind: PIIKind) -> Column:
        matches = find_matches(F.col("text"), kind.pattern)
        valid = (
            F.filter(matches, lambda span: kind.check(span["value"]))
            if kind.check
            else matches
        )
        return _as_spans(valid, kind)

    rows = docs.select(F.struct("*").alias("doc"), sanitize_text(text).alias("text"))
    rule_spans = F.when(
        F.col("text").rlike("[0-9@]"),
        F.concat(*map(find_valid_spans, UNAMBIGUOUS_KINDS)),
    )
    rows = rows.withColumn("certain", rule_spans.otherwise(F.array()))
    masked_text = replace_spans(
        F.col("text"), F.col("certain"), lambda _, n: F.repeat(F.lit("\0"), n)
    )
    return rows.withColumn("doubtful", let(masked_text, _candidates))


def _candidates(text: Column) -> Column:
    """Return candidate spans of the ambiguous kinds, each with its ``votes`` and ``features``."""

    def add_kind_and_context(span: Column, slicer: Combine) -> Column:
        kinds = [
            F.when(span["value"].rlike(f"^(?:{x.pattern})$"), x.name)
            for x in AMBIGUOUS_KINDS
        ]
        left_context = slicer(
            F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]
        )
        return span.withField("kind", F.coalesce(*kinds)).withField(
            "before", left_context
        )

    def add_votes_and_features(span: Column) -> Column:
        votes = [labeler(span) for labeler in LABELERS]
        features = [span[field].rlike(pattern) for field, pattern in FEATURES.values()]
        return span.withField("votes", F.array(votes)).withField(
            "features", F.array(features)
        )

    def annotate(matches: Column) -> Column:
        spans = with_slicer(
            text,
            lambda slicer: F.transform(
                matches, lambda x: add_kind_and_context(x, slicer)
            ),
        )
        return F.when(
            F.size(matches) > 0, F.transform(spans, add_votes_and_features)
        ).otherwise(F.array())

    combined_pattern = "|".join(kind.pattern for kind in AMBIGUOUS_KINDS)
    return let(
        find_matches(
            text, rf"(?<![\p{{L}}\p{{N}}])(?:{combined_pattern})(?![\p{{L}}\p{{N}}])"
        ),
        annotate,
    )

"""Personal data in texts: strict patterns, and weakly supervised decisions on looser ones.

Matches of the strict patterns always count. Looser candidates (numbers that fail their
checksum, national phone numbers, spelled-out e-mail addresses, IPv6 addresses) count when
a classifier accepts them. No labels are needed to train it: four labelers vote on every
span of the corpus, expectation-maximisation estimates how reliable each labeler is and
how probable each combination of votes makes personal data, and those probabilities train
a Naive Bayes classifier on the votes per kind and the span's length.

Everything is a DataFrame expression. Only sums over vote combinations, a few dozen
numbers, reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "gazetteer", "context", "border")

# A match starts where the previous one ended or at the start of a run of its characters:
# no other start can match, and long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:])(?=[0-9A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])",
    "phone": r"(?<![0-9+)(.-])(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
    r"|0[0-9]{2,4}[ /-][0-9]{6,8}|0[0-9](?:[ .-][0-9]{2}){4})(?![0-9-])",
}
# Texts without a match of these cannot hold any kind, or the one kind (strict or loose).
ANY_HINT = r"[0-9@]|[(\[]at[)\]]"
HINT = {
    ("email", True): "@",
    ("email", False): r"[(\[]at[)\]]",
    ("ip", True): r"[0-9]\.[0-9]",
    ("ip", False): "[0-9A-Fa-f]::?[0-9A-Fa-f]",
    ("card", True): r"[0-9][\x20-]?[0-9]",
    ("phone", True): r"\+[0-9]",
    ("phone", False): "[0-9]{3}[ ./-][0-9]{4}|0[0-9][ .-][0-9]{2}[ .-]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"

# What each kind's values usually begin or end with: common top-level domains, public
# first octets, issuer digits of payment cards, country codes.
GAZETTEER = {
    "email": r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|nl|ch|at|jp|cn|in|br)$",
    "ip": r"^(?!0*(?:0|10|127|169|255)\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0-9]|6)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9]|0[1-9])",
}
FOR = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|handy)\b",
}
AGAINST = r"(?i)\b(?:version|order|invoice|isbn|issn|serial|token|key|id|no|part|ticket|section)\b"

_SPANS = "array<struct<start: int, end: int, value: string>>"


@dataclass(frozen=True)
class SpanModel:
    """Naive Bayes log-odds: the prior, and one weight per feature and value."""

    prior: float
    weights: dict[str, float]


def _found(text: Column, pattern: str, hint: str) -> Column:
    """All leftmost matches that do not overlap, with code-point offsets."""
    empty = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["piece"])
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    values, pieces = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(values, pieces, lambda value, piece: F.struct(piece.alias("piece"), value.alias("value")))
    pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())  # one more piece than values
    return F.when(text.rlike(hint), F.aggregate(pairs, start, add)["spans"]).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the checksum of payment cards."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}\z")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _voted(text: Column, kind: str, span: Column, strict: Column) -> Column:
    """One span with its kind, whether it is a strict match, its votes (1, 0 or -1) and its length class."""
    before = F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))
    beside = F.concat(F.substring(before, -1, 1), F.lit(" "), F.substring(text, span["end"] + 1, F.lit(1)))

    def yes_no(test: Column) -> Column:
        return F.when(test, 1).otherwise(-1)

    return F.struct(
        F.lit(kind).alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        strict.alias("strict"),
        yes_no(strict).alias("format"),
        yes_no(span["value"].rlike(GAZETTEER[kind])).alias("gazetteer"),
        F.when(before.rlike(AGAINST), -1).when(before.rlike(FOR[kind]), 1).otherwise(0).alias("context"),
        yes_no(~beside.rlike(r"[\p{L}0-9=_/#]")).alias("border"),
        F.least((span["end"] - span["start"]) / 6, F.lit(5)).cast("int").alias("size"),
    )


def with_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``spans``: all strict matches of ``text``, and the looser spans that overlap none of them."""
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*(_strict_spans(text, k) for k in KINDS), *(_loose_spans(text, k) for k in LOOSE))
    spans = F.coalesce("spans", F.array())

    def clear(span: Column) -> Column:
        return ~F.exists(spans, lambda s: s["strict"] & (s["start"] < span["end"]) & (span["start"] < s["end"]))

    found = documents.withColumn("spans", F.when(text.rlike(ANY_HINT), found))
    return found.withColumn("spans", F.filter(spans, lambda s: s["strict"] | clear(s)))


def _strict_spans(text: Column, kind: str) -> Column:
    """Valid matches; numbers as long as a card's that fail its checksum stay as candidates."""
    found = _found(text, STRICT[kind], HINT[kind, True])
    if kind == "card":
        found = F.filter(found, lambda s: F.length(_digits(s["value"])).between(14, 19))
    else:
        found = F.filter(found, lambda s: _valid(kind, s["value"]))
    return F.transform(found, lambda s: _voted(text, kind, s, _valid(kind, s["value"])))


def _loose_spans(text: Column, kind: str) -> Column:
    return F.transform(_found(text, LOOSE[kind], HINT[kind, False]), lambda s: _voted(text, kind, s, F.lit(False)))


def _likelihoods(rows: DataFrame, rounds: int) -> Column:
    """Probability that a vote combination is personal data, by expectation-maximisation."""
    given = {(j, v, y): (0.7 if v == (1 if y else -1) else 0.15) for j in LABELERS for v in (-1, 0, 1) for y in (0, 1)}
    prior = 0.5

    def posterior() -> Column:
        odds = F.lit(math.log(prior / (1 - prior)))
        for j in LABELERS:
            odds += F.element_at(F.array(*(F.lit(math.log(given[j, v, 1] / given[j, v, 0])) for v in (-1, 0, 1))), F.col(j) + 2)
        return 1 / (1 + F.exp(-odds))

    for _ in range(rounds):
        weighed = rows.withColumn("yes", F.col("n") * posterior()).withColumn("no", F.col("n") - F.col("yes"))
        sums = [F.sum(F.when(F.col(j) == v, F.col(c))).alias(f"{j}{v}{c}") for j in LABELERS for v in (-1, 0, 1) for c in ("no", "yes")]
        sums = weighed.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), *sums).first()
        prior = (sums["yes"] + 1) / (sums["yes"] + sums["no"] + 2)
        for j, v, y in given:
            side = "yes" if y else "no"
            given[j, v, y] = ((sums[f"{j}{v}{side}"] or 0) + 0.5) / (sums[side] + 1.5)
    return posterior()


def _features(row: Column | None = None) -> Column:
    """Names of the features that a span has: each vote and the length class, by kind."""
    kind, *values = (F.col(c) if row is None else row[c] for c in ("kind", *LABELERS, "size"))
    named = zip((*LABELERS, "size"), values, strict=True)
    return F.array(*(F.concat_ws(":", F.lit(c), kind, value.cast("string")) for c, value in named))


def fit_span_model(documents: DataFrame, rounds: int = 10) -> SpanModel:
    """Train the span classifier on all candidates of the column ``text``, without labels.

    Without any candidate the model accepts nothing.
    """
    spans = with_candidates(documents.select("text")).select(F.inline("spans"))
    rows = stored(spans.groupBy("kind", *LABELERS, "size").agg(F.count("*").alias("n")).coalesce(1), "votes")
    if rows.isEmpty():
        return SpanModel(-1.0, {})
    weighed = rows.withColumn("yes", F.col("n") * _likelihoods(rows, rounds))
    parts = weighed.select("n", "yes", F.explode(_features()).alias("feature")).groupBy("feature")
    parts = parts.agg(F.sum("yes").alias("yes"), F.sum("n").alias("n")).collect()
    total = weighed.agg(F.sum("yes").alias("yes"), F.sum("n").alias("n")).first()
    yes, no = total["yes"] + 1, total["n"] - total["yes"] + 1
    weights = {r["feature"]: math.log((r["yes"] + 0.5) / yes) - math.log((r["n"] - r["yes"] + 0.5) / no) for r in parts}
    return SpanModel(math.log(yes / no), weights)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``documents`` with ``spans``: kind, start, end (code points, end exclusive) and strict.

    Sorted by start, then kind in the order of ``KINDS``. Strict matches always stay; a looser
    span stays if the model accepts it and it overlaps no strict one. A null or empty text has
    no spans. A column already named ``spans`` is replaced.
    """
    known = F.create_map(*(F.lit(x) for pair in (model.weights or {"": 0.0}).items() for x in pair))

    def accepted(span: Column) -> Column:
        weights = F.transform(_features(span), lambda name: F.coalesce(F.element_at(known, name), F.lit(0.0)))
        return F.aggregate(weights, F.lit(model.prior), lambda total, weight: total + weight) > 0

    place = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    chosen = F.filter("spans", lambda s: s["strict"] | accepted(s))

    def ordered(span: Column) -> Column:
        parts = {"start": span["start"], "place": place[span["kind"]]} | {c: span[c] for c in ("end", "kind", "strict")}
        return F.struct(*(value.alias(name) for name, value in parts.items()))

    return with_candidates(documents).withColumn("spans", F.array_sort(F.transform(chosen, ordered)))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans share the first one's."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
        parts = F.when(span["start"] >= state["at"], parts).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.concat_ws("", state["parts"]), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)

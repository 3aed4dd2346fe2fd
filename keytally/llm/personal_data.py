"""Find and mask personal data by weak supervision, with SQL functions alone.

Patterns propose spans.  Three labelers vote on each: the strict format of its
kind, a gazetteer of known beginnings and endings, and the words before it.
Expectation-maximisation weighs the labelers by how well they agree, and a
naive Bayes model trained on its verdicts decides on the spans that no strict
pattern vouches for.  Only counts of vote patterns, a few hundred rows at
most, leave the executors.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.sources.lines import read_table

KINDS = ("email", "ip", "card", "phone")

#: Strict patterns.  Possessive quantifiers and the start conditions keep matches as they are and time linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns, whose matches need the votes: spelled-out addresses, IPv6, numbers without country code.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[a-z0-9-]++"
             r"(?:\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[a-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-f:])[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}(?![0-9a-f:])",
    "phone": r"(?<![0-9+().-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
}
#: A text without a match of these has none of the kind.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"(?i)dot[\x20)\]]", "ip": "(?i)[0-9a-f]:[0-9a-f]", "phone": r"[0-9][\x20.-][0-9]{4}"}

#: Known endings or beginnings: common top-level domains, card issuers, dialling areas.
#: Endings that are also English words don't count after a plain "dot".
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ca|au|jp|nl|ch|se|pl|br|(?<!\x20dot\x20)(it|us|at|be|in))$",
    "ip": r"^(?!0|10\.|127\.|255\.)", "card": "^(4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^(\+[1-9]|\(?[2-9])",
}
FOR_WORDS = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach|address)\b", "ip": r"(?i)\b(ip|host|server|login|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|telephone|mobile|cell|call|fax|contact|telefon|tel[eé]fono)\b",
}
#: Matches of ordinary words, for which an unknown ending is a vote against; elsewhere it is no vote.
ORDINARY = r"(?i)\x20at\x20.*\x20dot\x20"
AGAINST_WORDS = r"(?i)\b(isbn|issn|order|invoice|version|serial|part|ticket|patent|page|sku|doi)\b"
CONTEXT = 40
_SPAN = "struct<start:int,stop:int,value:string>"


def _matches(text: Column, pattern: str, hint: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``: code points ``start`` and ``stop``, and ``value``.

    The text between matches gives their places.  One array element binds
    the two lists so that they are made once.
    """
    parts = F.array(F.struct(F.split(text, pattern, -1).alias("gaps"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(done: Column, i: Column, part: Column) -> Column:
        value = F.get(part["found"], i)
        start = done["at"] + F.length(F.get(part["gaps"], i))
        stop = start + F.length(value)
        span = F.struct(start.alias("start"), stop.alias("stop"), value.alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place(part: Column) -> Column:
        return F.when(F.size(part["found"]) > 0, F.aggregate(
            F.sequence(F.lit(0), F.size(part["found"]) - 1), empty, lambda done, i: add(done, i, part))["spans"])

    none = F.array().cast(f"array<{_SPAN}>")
    return F.when(text.rlike(hint), F.coalesce(F.get(F.transform(parts, place), F.lit(0)), none)).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    """Whether a strict match holds the numbers that its kind allows."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "card":
        digits = _digits(value)

        def luhn(i: Column) -> Column:
            doubled = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
            return doubled - F.when(doubled > 9, 9).otherwise(0)

        total = F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), luhn), F.lit(0),
                            lambda a, b: a + b)
        return F.length(digits).between(14, 19) & F.when(F.length(digits) <= 19, total % 10 == 0).otherwise(False)
    return F.lit(True)


def _described(text: Column, kind: str, spans: Column, strict: bool) -> Column:
    """Spans with their kind, whether they are certain, and their votes and features as one short text."""

    def describe(span: Column) -> Column:
        value = span["value"]
        sure = _passes(kind, value) if strict else F.lit(False)
        before = F.substr(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)),
                          F.least(span["start"], F.lit(CONTEXT)))
        shape = F.lit("a") if strict else F.when(value.rlike(r"[\[(]"), "b").otherwise("c")
        votes = F.concat_ws(
            "", F.lit(kind + ":"), F.when(sure, "+").otherwise("-" if strict else "0"),
            F.when(value.rlike(GAZETTEER[kind]), "+").when(value.rlike(ORDINARY), "-").otherwise("0"),
            F.when(before.rlike(AGAINST_WORDS), "-").when(before.rlike(FOR_WORDS[kind]), "+").otherwise("0"),
            shape, F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("string"))
        return F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                        span["stop"].alias("stop"), F.lit(kind).alias("kind"), sure.alias("sure"),
                        votes.alias("votes"))

    return F.transform(spans, describe)


def candidate_spans(text: Column) -> Column:
    """Every proposed span of ``text`` in order: start, stop, kind, whether it is certain, votes."""
    found = [_described(text, kind, _matches(text, STRICT[kind], HINTS[kind]), True) for kind in KINDS]
    found += [_described(text, kind, _matches(text, LOOSE[kind], LOOSE_HINTS[kind]), False) for kind in LOOSE]
    return F.array_sort(F.concat(*found))


def _cast(marks: str) -> list[tuple[int, str]]:
    """The labelers that vote on a span, with their votes."""
    return [(labeler, vote) for labeler, vote in enumerate(marks[:3]) if vote != "0"]


def estimate(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that spans with each vote pattern are personal data, by expectation-maximisation.

    ``counts``: spans per pattern.  Each labeler of a kind has one rate of
    each vote for true spans and one for false ones.  Each starts with three
    made-up votes, two of them right, so that no rate is zero and few spans
    are judged by their votes.  A labeler that abstains (``0``) says nothing
    about the span.
    """
    truth = {v: 0.9 if v.split(":")[1][:3].count("+") > v.split(":")[1][:3].count("-") else 0.1 for v in counts}
    for _ in range(rounds):
        rate, total, spans = {}, defaultdict(lambda: 3.0), defaultdict(lambda: 1.0)
        for votes in counts:
            kind, marks = votes.split(":")
            for labeler, _ in _cast(marks):
                rate |= {(kind, side, labeler, vote): 1.0 + ((vote == "+") == side) for side in (0, 1) for vote in "+-"}
        for votes, n in counts.items():
            kind, marks = votes.split(":")
            for side, share in ((1, truth[votes]), (0, 1 - truth[votes])):
                spans[kind, side] += n * share
                for labeler, vote in _cast(marks):
                    rate[kind, side, labeler, vote] += n * share
                    total[kind, side, labeler] += n * share
        for votes in counts:
            kind, marks = votes.split(":")
            odds = math.log(spans[kind, 1] / spans[kind, 0])
            for labeler, vote in _cast(marks):
                odds += math.log(rate[kind, 1, labeler, vote] / total[kind, 1, labeler])
                odds -= math.log(rate[kind, 0, labeler, vote] / total[kind, 0, labeler])
            truth[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return truth


def accepted_votes(counts: dict[str, int]) -> list[str]:
    """Vote patterns of the uncertain spans that the trained classifier takes for personal data.

    A naive Bayes model over votes, shape and length learns from the
    estimated probabilities, and its odds decide.  Only spans with a vote for
    them and none against are asked about.  Features that are equally rare on
    both sides, or hardly seen, leave the odds as they are.
    """
    truth = estimate(counts)
    seen, every = defaultdict(float), defaultdict(float)
    for votes, n in counts.items():
        kind, marks = votes.split(":")
        for side, share in ((1, truth[votes]), (0, 1 - truth[votes])):
            seen[kind, side] += n * share
            for feature, value in [*_cast(marks), *enumerate(marks[3:], 3)]:
                seen[kind, side, feature] += n * share
                seen[kind, side, feature, value] += n * share
                every[kind, feature] += n * share
                every[kind, feature, value] += n * share
    taken = []
    for votes in counts:
        kind, marks = votes.split(":")
        odds = math.log((seen[kind, 1] + 0.5) / (seen[kind, 0] + 0.5))
        for feature, value in [*_cast(marks), *enumerate(marks[3:], 3)]:
            usual = every[kind, feature, value] / every[kind, feature]
            true, false = ((seen[kind, side, feature, value] + usual) / (seen[kind, side, feature] + 1) for side in (1, 0))
            odds += math.log(true / false)
        if odds > 0 and marks[0] == "0" and "-" not in marks[:3] and "+" in marks[:3]:
            taken.append(votes)
    return sorted(taken)


def with_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pii``: the spans of personal data in its text, in order.

    Each has ``start``, ``stop`` (code points, exclusive), ``kind`` and
    ``sure`` (found by a strict pattern whose check it passes).  Spans of
    different kinds may overlap; uncertain ones never overlap certain ones.
    Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = docs.select(F.explode(candidate_spans(text)).alias("span")).groupBy("span.votes").count()
    # At most a few hundred vote patterns exist.
    accepted = accepted_votes({row["votes"]: row["count"] for row in counts.collect()})

    def choose(bound: Column) -> Column:
        spans = bound["spans"]
        sure = F.filter(spans, lambda s: s["sure"])
        if not accepted:
            return sure
        return F.filter(spans, lambda s: s["sure"] | (s["votes"].isin(accepted) & ~F.exists(
            sure, lambda t: (t["start"] < s["stop"]) & (s["start"] < t["stop"]))))

    chosen = F.get(F.transform(F.array(F.struct(candidate_spans(text).alias("spans"))), choose), F.lit(0))
    return docs.withColumn("pii", chosen)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one, named after the first.  Other columns stay;
    null texts stay null.
    """
    pieces = "array<struct<start:int,stop:int,kind:string>>"
    text = F.col(f"row.`{text_col}`")
    found = with_personal_data(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                                           F.col(text_col).alias("text")))

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        whole = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"),
                         last["kind"].alias("kind"))
        own = F.struct(span["start"].alias("start"), span["stop"].alias("stop"), span["kind"].alias("kind"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(whole))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] > span["start"]), joined).otherwise(
            F.concat(done, F.array(own)))

    def masked(bound: Column) -> Column:
        spans = bound["spans"]
        parts = F.transform(spans, lambda s, i: F.concat(
            F.substr(text, F.coalesce(F.get(spans, i - 1)["stop"], F.lit(0)) + 1,
                     s["start"] - F.coalesce(F.get(spans, i - 1)["stop"], F.lit(0))),
            F.lit("["), F.upper(s["kind"]), F.lit("]")))
        rest = F.substr(text, F.get(spans, F.size(spans) - 1)["stop"] + 1, F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    merged = F.aggregate("pii", F.array().cast(pieces), merge)
    new = F.get(F.transform(F.array(F.struct(merged.alias("spans"))), masked), F.lit(0))
    return found.select(*[
        (F.when(F.size("pii") > 0, new).otherwise(text) if c == text_col else F.col(f"row.`{c}`")).alias(c)
        for c in docs.columns])


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    sure = F.filter("pii", lambda s: s["sure"])

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(F.col("pii")).alias("spans"))

"""Personal identifiers in text: fixed patterns, and contexts learned from what those find.

Emails, IP addresses, card and phone numbers that match a fixed pattern are the
seeds.  The two words in front of a seed form a lexical pattern.  Spark scores
the graph of patterns and the values they introduce: a pattern is as good as the
share of its values that are identifiers, and a value is as good as the best
other pattern that introduces it.  Patterns that end up with a high score point out further identifiers
that no fixed pattern matches, such as a local phone number after "call me at".
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.sources.storage import saved

#: Spans name their kind by its place in this list.
KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:int,start:int,end:int>>"
_FOUND = "struct<kind:int,start:int,end:int,context:string,value:string>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_ips = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+").finditer
_cards = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_phones = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_digits = re.compile(r"[^0-9]").sub
_OPENING, _CLOSING = "\"'([{<", "\"')]}>.,;:!?"
# Groups of digits, in brackets or not.  After a blank a single digit starts something else ("0199 2 times").
_NUMBER = (r"(?:\([0-9]++\)|[0-9]++)(?:[.-](?:\([0-9]++\)|[0-9]++)|\([0-9]++\)|(?<=\))[0-9]++"
           r"| (?:- )?(?:\([0-9]++\)|[0-9]{2,}+))*")
_identifier_like = re.compile(
    rf"(?<!\S)(?:[\"'(\[{{<]*?(?P<number>{_NUMBER})(?=[\"')\]}}>.,;:!?]*+(?!\S))|[^\s0-9@]*+[0-9@]\S*)").finditer


def _emails(text: str) -> list[tuple[int, int]]:
    """Email spans in linear time: look at each @ and take the local part in front of it."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _domain(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return spans


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each match of a fixed pattern, by kind and then start, in code points."""
    spans = [(0, s, e) for s, e in _emails(text)]
    spans += [(1, *m.span()) for m in _ips(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _cards(text):
        digits = _digits("", m[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in _phones(text) if 8 <= len(_digits("", m[0])) <= 15]
    return spans


def _with_contexts(text: str) -> list[dict]:
    """Seeds and, with kind -1, other strings that look like identifiers, each with its context."""
    seeds = pattern_spans(text)
    covered = sorted((s, e) for _, s, e in seeds)
    found, parts, done, i = list(seeds), [], 0, 0
    for start, end in covered:  # digits of seeds join no other number
        parts += [text[done:start], "\0" * (end - max(start, done))]
        done = max(done, end)
    for m in _identifier_like("".join(parts) + text[done:]):
        start, end = m.span("number")
        if start < 0:
            start = m.start() + len(m[0]) - len(m[0].lstrip(_OPENING))
            end = m.end() - len(m[0]) + len(m[0].rstrip(_CLOSING))
        while i < len(covered) and covered[i][1] <= start:
            i += 1
        if start < end and (i == len(covered) or covered[i][0] >= end):
            found.append((-1, start, end))
    return [{"kind": kind, "start": start, "end": end, "value": text[start:end], "context": _context(text, start)}
            for kind, start, end in found]


def _context(text: str, start: int) -> str:
    """The two whole words before a value and its opening brackets or quotes."""
    size = 80
    while True:  # further back until both words are whole
        before = text[max(0, start - size):start].rstrip(_OPENING)
        words = before.split()
        if len(words) > 2 or size >= start:
            return " ".join(words[-2:]).lower()
        size *= 4


def scan(text: Column) -> Column:
    """What ``learn_identifiers`` needs to know of each whole text; a null text has nothing."""
    return F.arrow_udf(_scan, f"array<{_FOUND}>")(text)


def _scan(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                               ("context", pa.string()), ("value", pa.string())]))
    return pa.array([_with_contexts(t.as_py() or "") for t in texts], kind)


def score_patterns(found: DataFrame, rounds: int = 3, min_seeds: int = 3) -> DataFrame:
    """``context, kind, score`` of the contexts that introduce at least ``min_seeds`` different seeds.

    ``found`` has a row of ``context``, ``value`` and ``kind`` (-1: unknown) for each occurrence.
    """
    edges = saved(found.where("context <> ''").groupBy("context", "value").agg(F.max("kind").alias("seed")),
                  "contexts")
    totals = edges.groupBy("context").agg(F.count("*").alias("values"))
    support = (edges.where("seed >= 0").groupBy("context", F.col("seed").alias("kind"))
               .agg(F.count("*").alias("seeds")).where(F.col("seeds") >= min_seeds).join(totals, "context"))
    patterns = saved(support.withColumn("score", F.col("seeds") / F.col("values")), "patterns")
    unknown = edges.where("seed < 0").select("context", "value")
    for _ in range(rounds - 1):
        # A value that good patterns introduce elsewhere speaks for this pattern too.  The pattern's own
        # score says nothing new, so a value's best pattern takes its belief from the second best.
        scored = saved(unknown.join(patterns.select("context", "kind", "score"), "context"), "scored")
        best = scored.groupBy("value", "kind").agg(F.max(F.struct("score", "context")).alias("best"))
        ranked = scored.join(best, ["value", "kind"])
        others = ranked.where("context <> best.context").groupBy("value", "kind").agg(F.max("score").alias("second"))
        gained = (ranked.join(others, ["value", "kind"])
                  .groupBy("context", "kind").agg(F.sum(F.when(F.col("context") == F.col("best.context"), F.col("second"))
                                                        .otherwise(F.col("best.score"))).alias("gained")))
        patterns = saved(patterns.drop("score").join(gained, ["context", "kind"], "left").withColumn(
            "score", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("values")).drop("gained"), "patterns")
    return patterns.select("context", "kind", "score")


def learn_identifiers(scanned: DataFrame, min_score: float = 0.8) -> DataFrame:
    """``scanned`` with ``base_spans`` and ``spans``, both sorted by kind, start and end.

    ``scanned`` holds the result of ``scan`` in the column ``found``, which is
    dropped.  ``base_spans`` are matches of the fixed patterns; ``spans`` adds what
    contexts with a score of ``min_score`` or more introduce.  Every row stays,
    repeated ones too, with all its other columns.
    """
    rows = saved(scanned.withColumn("_row", F.monotonically_increasing_id()), "scanned")
    found = rows.select("_row", F.inline("found"))
    best = (score_patterns(found).where(F.col("score") >= min_score).groupBy("context")
            .agg(F.max_by("kind", F.struct("score", "kind")).alias("learned")))
    added = (found.where("kind < 0").join(best, "context").groupBy("_row")
             .agg(F.collect_list(F.struct(F.col("learned").alias("kind"), "start", "end")).alias("_added")))
    base = F.expr(f"cast(transform(filter(found, f -> f.kind >= 0), f -> struct(f.kind, f.start, f.end)) as {SPANS})")
    return (rows.withColumn("base_spans", F.sort_array(base)).join(added, "_row", "left")
            .withColumn("spans", F.sort_array(F.concat("base_spans", F.coalesce(
                "_added", F.array().cast(SPANS)))))
            .drop("_row", "_added", "found"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(text: Column, spans: Column) -> Column:
    """Each text with its spans replaced by their kind, such as ``[EMAIL]``; null stays null.

    Spans that overlap are replaced together, under the kind of the first.
    """
    found = F.size(spans) > 0
    return F.when(found, F.arrow_udf(_mask, "string")(F.when(found, text), spans)).otherwise(text)


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the identifiers in ``text`` replaced by their kind; other columns may have any name."""
    scanned = docs.select(F.struct(*docs.columns).alias("document"), scan(F.col("text")).alias("found"))
    found = learn_identifiers(scanned)
    text = mask(F.col("document.text"), F.col("spans")).alias("text")
    return found.select(*[text if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    masked = []
    for text, found in zip(texts, spans):
        text, found, parts, done = text.as_py(), found.as_py(), [], 0
        for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found or []):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        masked.append(text if text is None else "".join(parts) + text[done:])
    return pa.array(masked, pa.string())

"""Quality rules whose cutoffs bound how many good documents they reject.

Each rule compares one share of a text (symbols, repeated words and so on) with a
cutoff. Cutoffs are used in a stratum only if labelled good documents there prove,
by an exact binomial bound, that all rules together reject few of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import exp, lgamma, log, log1p
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import renamed, text_blocks
from kestrel.session import read_table

SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!?=_~^@+\\/{}[]"
COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marks", "n_upper", "n_distinct",
]

#: Each rule's share of a text; a text fails the rule if its share is above the cutoff.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "upper": ("n_upper", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
}

#: How much larger each rule's cutoff is than that for symbols. Prose has hardly any symbols, but capitals at the
#: start of names and sentences, and phrases and lines that it repeats on purpose.
SCALES = {"symbols": 1, "marks": 1, "upper": 4, "repeats": 8, "dup_lines": 8}

#: Cutoffs for symbols, fixed in advance so that the labelled documents serve only to test them.
GRID = [0.005, 0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.75]


def repeat_words(words: list) -> int:
    """Words inside three-word windows that stand twice or more in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = sum(map(text.count, " \t\n\x0b\f\r"))
    return (
        len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeat_words(words), len(lines), sum(map(text.count, MARKS)),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), len(set(words)),
    )


def with_counts(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` and a struct ``_counts`` of the counts of its whole ``text``."""
    kind = pa.struct([(c, pa.int64()) for c in COUNTS])
    names = {c: "text" if c == "text" else f"c{i}" for i, c in enumerate(columns)}
    sent = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in ({"text": "text"} | names).items()])
    kept = [f for f in sent.schema if f.name in names.values()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    schema += ", counts struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [dict(zip(COUNTS, text_counts(t))) for t in block.column("text").to_pylist()]
            out = [block.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*out, pa.array(rows, kind)], [*(f.name for f in kept), "counts"])

    counted = sent.mapInArrow(count, schema)
    return counted.select(*[F.col(name).alias(c) for c, name in names.items()], F.col("counts").alias("_counts"))


def base_failed(counts: str = "_counts"):
    """Under 50 words, or more than half of the words in repeated windows."""
    n = F.col(f"{counts}.n_words")
    return (n < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n)


def share(rule: str, counts: str = "_counts"):
    part, whole = SHARES[rule]
    return F.col(f"{counts}.{part}") / F.greatest(F.col(f"{counts}.{whole}"), F.lit(1))


def upper_bound(errors: int, n: int, risk: float) -> float:
    """Exact binomial upper bound (Clopper-Pearson) of a rate with ``errors`` in ``n`` trials.

    The largest p for which ``errors`` or fewer are seen with a chance of ``risk``.
    """
    if errors >= n:
        return 1.0

    def chance(p: float) -> float:
        logs = [
            lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p)
            for k in range(errors + 1)
        ]
        top = max(logs)
        return exp(top) * sum(exp(x - top) for x in logs)

    low, high = errors / n, 1.0
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if chance(mid) > risk else (low, mid)
    return high


def choose_cutoffs(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.02, risk: float = 0.05
) -> list[tuple[str | None, str, float]]:
    """``(stratum, rule, cutoff)``: the lowest cutoffs of all rules that are proven safe.

    With confidence ``1 - risk``, all rules together reject at most ``max_rejected`` of
    the good documents of every stratum, beyond the base checks. The cutoffs of all rules
    are lowered together along ``GRID``, loosest first, and the first ones without proof end the
    search. A fixed sequence needs no correction for its length, so the risk is shared among
    the strata only. Strata with few or no labels keep all documents. ``stratum`` is
    a column with few values: one row for each is collected.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    held = with_counts(docs, ["doc_id", stratum]).join(good, "doc_id").where(~base_failed())
    steps = sorted(GRID, reverse=True)
    errors = [
        F.count_if(reduce(or_, [share(rule) > scale * cutoff for rule, scale in SCALES.items()])).alias(f"step_{k}")
        for k, cutoff in enumerate(steps)
    ]
    rows = held.groupBy(F.col(stratum).cast("string").alias("stratum")).agg(F.count(F.lit(1)).alias("n"), *errors).collect()
    found = []
    for row in rows:
        safe = None
        for k, cutoff in enumerate(steps):
            wrong = row[f"step_{k}"]
            if wrong > max_rejected * row["n"] or upper_bound(wrong, row["n"], risk / len(rows)) > max_rejected:
                break
            safe = cutoff
        if safe is not None:
            found += [(row["stratum"], rule, scale * safe) for rule, scale in SCALES.items()]
    return found


def passes(cutoffs: list[tuple[str | None, str, float]], stratum: str = "lang"):
    """Condition on ``_counts``: the base checks hold and no share is above its stratum's cutoff."""
    failed = F.lit(False)
    for value, rule, cutoff in cutoffs:
        failed = failed | (F.col(stratum).cast("string").eqNullSafe(F.lit(value)) & (share(rule) > cutoff))
    return ~base_failed() & ~failed


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    Null and empty texts have no words and go. Repeated rows are judged alike.
    """
    cutoffs = choose_cutoffs(docs, labels, stratum)
    rows = renamed(docs, "doc_id", "text", stratum)
    return with_counts(rows, rows.columns).where(passes(cutoffs, stratum)).drop("_counts").toDF(*docs.columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document in ``documents``, with cutoffs proven on ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    cutoffs = choose_cutoffs(docs, read_table(spark, tables_dir, "labels"))
    return with_counts(docs, ["doc_id", "lang"]).select(
        "doc_id", *[F.col(f"_counts.{c}") for c in COUNTS[:5]],
        base_failed().alias("base_failed"), passes(cutoffs).alias("kept"),
    )

"""Column expressions for cleaning and counting terms."""

from __future__ import annotations

import re
from collections import Counter
from string import punctuation

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# Term delimiters: space, tab, line feed, carriage return and form feed.
DELIMITERS = "[ \\t\\n\\r\\f]+"
# The 32 ASCII punctuation characters, deleted from terms rather than split on.
PUNCTUATION = "\\p{Punct}"
MIN_TERM_LENGTH = 4
# Characters between delimiters and punctuation, as a Python pattern.
RUN = re.compile(f"[^ \\t\\n\\r\\f{re.escape(punctuation)}]+")


def clean_terms(text: Column, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Kept terms of ``text`` in order, as an array.

    Punctuation is deleted and the text split at delimiter runs; pieces shorter
    than ``min_length`` code points are dropped. Deleting punctuation before
    splitting gives the same pieces as deleting it from each piece, because
    punctuation and delimiters never overlap.
    """
    stripped = F.regexp_replace(F.coalesce(text, F.lit("")), PUNCTUATION, "")
    return F.filter(F.split(stripped, DELIMITERS), lambda t: F.length(t) >= min_length)


def count_substrings(text: str, terms: list[str]) -> list[int]:
    """Non-overlapping occurrences of each term in the text, at least 1.

    A term holds no delimiter or punctuation, so each occurrence lies inside one run of other characters. An Aho-Corasick
    automaton finds all terms in one pass over the distinct runs, each weighted by how often it stands in the text.
    """
    if not len(terms):
        return []
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(term, number)
    automaton.make_automaton()
    lengths = list(map(len, terms))
    found = [0] * len(terms)
    for run, times in Counter(RUN.findall(text)).items():
        ends: dict[int, int] = {}
        for last, number in automaton.iter(run):
            if last + 1 - lengths[number] >= ends.get(number, 0):
                found[number] += times
                ends[number] = last + 1
    return [max(1, n) for n in found]


def substring_counts(text: Column, terms: Column) -> Column:
    """``array<struct<term, tf>>``: each distinct term with its non-overlapping occurrences in ``text``, raised to 1.

    Counting runs in Arrow batches, inside the row that holds the text.
    """
    @F.pandas_udf(ArrayType(LongType()))
    def count_each(texts: pd.Series, terms: pd.Series) -> pd.Series:
        return pd.Series([count_substrings(text, ts) for text, ts in zip(texts, terms)])

    counts = count_each(F.coalesce(text, F.lit("")), terms)
    return F.arrays_zip(terms.alias("term"), counts.alias("tf"))

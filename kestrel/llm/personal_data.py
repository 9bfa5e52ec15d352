"""Personal identifiers in texts, plain or disguised, with their places in the source.

Plain identifiers are found in the text as it stands. A transducer then rewrites
disguises (look-alike letters, spelled digits, "at" and "dot" for their signs) while
it keeps the source place of every character it writes. What the same patterns find in
the rewritten text is mapped back to the source.

"jane at example.com" and "available at example.com" have one form. A bare "at" stands for its sign
unless the word before it is an ordinary one: one of ``PLAIN_WORDS``, or one that the table's texts hold
mostly in lower case, as prose does with all words but names. If the dot is spelled out as well, the word
after "at" must be ordinary too, as in "look at the dot com".
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import staged, text_blocks
from kestrel.session import read_table

KINDS = ["email", "ip", "card", "phone"]

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts, which saves trying each digit of long runs.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁɡһӏοαρνⅰⅼАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdghloapvilABEKMHOPCTXIJSABEZHIKMNOPTYX"))

#: Signs that stand for the ones identifiers use.
SIGNS = {"＠": "@", "﹫": "@", "．": ".", "。": ".", "․": ".", "＋": "+", "－": "-", "‐": "-", "‑": "-", "–": "-", "−": "-", "\u00a0": " "}

#: Characters that show nothing.
HIDDEN = "\u200b\u200c\u200d\u2060\ufeff\u00ad"

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}

#: Words that often stand before "at" and a place on the web, whatever the table holds.
PLAIN_WORDS = frozenset(
    """a an and are available be been chat find found go hosted is it join look looked looking learn live located me meet met more
    online or page read register see shop site start stay stop subscribe the them this today up us visit was website work works""".split()
)

#: A word, a bare "at", the first part of a domain and its dot, as a Java pattern.
BARE_ADDRESS = r"(?iU)(?<![\p{L}\p{N}])([\p{L}\p{N}]++)\s++at\s++([a-z0-9-]++)(?:\s++dot\s++|\s*+[\[({]\s*+dot\s*+[\])}]\s*+|\.)[a-z0-9]"

#: A word of prose, as a Java pattern: between spaces, and not before what could be a disguised sign.
PROSE_WORD = r"(?iU)(?<!\S)([\p{L}\p{N}]++)(?=[,.;:!?]?+(?:\s|$))(?!\s++(?:(?:at|dot)\b|[\[({<]))"

#: What the transducer rewrites, tried in this order at each place. Words in brackets stand for their sign anywhere,
#: bare ones only between words that could be parts of an address.
REWRITES = re.compile(
    r"""
    (?=[\s\[({<])(?:
        (?P<at>\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*)
        | (?P<dot>\s*[\[({<]\s*(?:dot|punkt|punto|point|\.)\s*[\])}>]\s*)
        | (?P<bare_at>(?<=\w)\s+at\s+(?=(?P<label>[a-z0-9-]+)(?P<sign>\s+dot\s+|\s*[\[({]\s*dot\s*[\])}]\s*|\.)[a-z0-9]))
        | (?P<bare_dot>(?<=\w)\s+dot\s+(?=[a-z0-9]))
    )
    | \b(?=[efnopstz])(?:
        (?P<plus>plus\s+(?=(?:zero|oh|one|two|three|four|five|six|seven|eight|nine|[0-9])\b))
        | (?P<digit>(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)\b)
    )
    | (?P<other>[^\x00-\x7f])
    """,
    re.VERBOSE | re.IGNORECASE,
)


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, ``@`` and a domain with a dot, found from their ``@``."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (end := domain.end())
        at = text.find("@", max(at + 1, end))


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the identifiers in a text as it stands."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


@lru_cache(maxsize=100_000)
def plain_sign(sign: str) -> str:
    """What a character outside ASCII stands for: itself, a Latin letter, digit or sign like it, or nothing."""
    if sign.isdecimal():
        return str(int(sign))
    form, _, code = unicodedata.decomposition(sign).partition(" ")
    if form in ("<wide>", "<font>") and " " not in code:
        sign = chr(int(code, 16))
    return SIGNS.get(sign) or LOOKALIKES.get(sign, "" if sign in HIDDEN else sign)


def is_prose(text: str, at: re.Match, ordinary: frozenset[str]) -> bool:
    """Whether a bare "at" is the word and not a disguised sign."""
    start = at.start()
    while start and not text[start - 1].isspace():
        start -= 1
    before, after = text[start:at.start()].lstrip("\"'([{<").lower(), at["label"].lower()
    return before in ordinary and (at["sign"] == "." or after in ordinary)


def rewritten(text: str, ordinary: frozenset[str] = PLAIN_WORDS) -> tuple[str, list[int], list[tuple[int, int, bool]]]:
    """The text without disguises, where its pieces start, and the source of each piece.

    A source is ``(start, end, copied)``; a piece that isn't copied is one sign.
    """
    out: list[str] = []
    cuts: list[int] = []
    sources: list[tuple[int, int, bool]] = []
    size = 0

    def add(piece: str, start: int, end: int, copied: bool) -> None:
        nonlocal size
        if piece:
            out.append(piece)
            cuts.append(size)
            sources.append((start, end, copied))
            size += len(piece)

    done, spelled = 0, -1
    for m in REWRITES.finditer(text):
        kind, (start, end) = m.lastgroup, m.span()
        if kind == "bare_at" and is_prose(text, m, ordinary):
            continue
        if kind == "digit":
            if spelled >= 0 and text[spelled:start] in (" ", "-"):
                done = start  # spelled digits in a row are one number
            sign, spelled = DIGIT_WORDS[m[0].lower()], end
        elif kind == "other":
            sign = plain_sign(m[0])
            if sign == m[0]:
                continue
        else:
            sign = {"at": "@", "bare_at": "@", "dot": ".", "bare_dot": ".", "plus": "+"}.get(kind, "")
        add(text[done:start], done, start, True)
        add(sign, start, end, False)
        done = end
    add(text[done:], done, len(text), True)
    return "".join(out), cuts, sources


def disguised(text: str, plain: list[tuple[str, int, int]], ordinary: frozenset[str] = PLAIN_WORDS) -> list[tuple[str, int, int]]:
    """Identifiers of the rewritten text that reach beyond the plain ones."""
    clean, cuts, sources = rewritten(text, ordinary)
    if clean == text:
        return []

    def source(at: int) -> tuple[int, int]:
        piece = bisect_right(cuts, at) - 1
        start, end, copied = sources[piece]
        return (start + at - cuts[piece], start + at - cuts[piece] + 1) if copied else (start, end)

    taken = sorted((start, end) for _, start, end in plain)
    found = []
    for kind, a, b in identifiers(clean):
        start, end = source(a)[0], source(b - 1)[1]
        rest = start
        for s, e in taken:
            if s <= rest:
                rest = max(rest, e)
        if rest < end:
            found.append((kind, start, end))
    return found


def joined(spans: list[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each span by start, then by kind."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def with_ordinary_words(docs: DataFrame, least: int = 3) -> DataFrame:
    """``docs`` with the array ``ordinary``: the words beside a bare "at" in each text that are ordinary in the table.

    A word is ordinary if at least ``least`` texts hold it in lower case as a ``PROSE_WORD``, and more than hold it otherwise. Only texts with
    such an "at" are joined with their words; the others pass with an empty array.
    """
    bare = F.coalesce(F.col("text").rlike(BARE_ADDRESS), F.lit(False))
    key = F.xxhash64("doc_id", "text")
    beside = F.concat(*[F.regexp_extract_all("text", F.lit(BARE_ADDRESS), F.lit(group)) for group in (1, 2)])
    asked = docs.where(bare).select(key.alias("row"), F.explode(F.transform(beside, F.lower)).alias("word")).distinct()
    asked = staged(asked, "words-beside-at")  # Spark then knows its size, and sends it to the texts if it is small
    held = docs.select(F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PROSE_WORD), F.lit(1)))).alias("form"))
    # Counted before the join, which then meets each word once and not once for each text that holds it.
    common = (
        held.groupBy(F.lower("form").alias("word"))
        .agg(F.count_if(F.col("form") == F.lower("form")).alias("lower"), F.count(F.lit(1)).alias("n"))
        .where((F.col("lower") >= least) & (2 * F.col("lower") > F.col("n")))
    )
    found = asked.join(common, "word").groupBy("row").agg(F.collect_set("word").alias("ordinary"))
    none = F.array().cast("array<string>")
    joined = docs.where(bare).withColumn("row", key).join(found, "row", "left")
    return docs.where(~bare).withColumn("ordinary", none).unionByName(joined.drop("row").withColumn("ordinary", F.coalesce("ordinary", none)))


def find_identifiers(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, plain, spans)`` for each row of ``docs``.

    The counts and ``plain`` are of undisguised identifiers; ``spans`` has all. Places count code points,
    ends are exclusive. Null and empty texts have none.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for text, ordinary in zip(block.column("text").to_pylist(), block.column("ordinary").to_pylist()):
                plain = identifiers(text or "")
                other = disguised(text or "", plain, PLAIN_WORDS.union(ordinary))
                kinds = [kind for kind, _, _ in plain]
                rows.append((*map(kinds.count, KINDS), joined(plain), joined(plain + other)))
            columns = [pa.array(c, pa.int64() if i < 4 else pa.string()) for i, c in enumerate(zip(*rows))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "plain", "spans"])

    return with_ordinary_words(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(
        searched, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, plain string, spans string"
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in every document of ``documents``."""
    found = find_identifiers(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans")

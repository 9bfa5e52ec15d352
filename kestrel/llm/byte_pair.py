"""Byte-level BPE by backtracking over longest matches.

An Aho-Corasick automaton gives the longest token that starts at each byte. Tokens are taken
greedily; a token may follow another only if merging their joint bytes would part there,
which a table remembers for each pair. If nothing fits, the last token is shortened. The result equals that of
applying all merges in order, in time linear in the bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import text_blocks, vocabulary_file
from kestrel.session import read_table

#: How byte-level vocabularies part a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces whose tokens are remembered at a time.
REMEMBERED = 1 << 18


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if visible, else one from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        tokens = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in self.special}
        self.ids = tokens
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = dict.fromkeys(tokens.values(), -1)
        for order, merge in enumerate(model["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            token = tokens[left + right]
            self.merged[tokens[left], tokens[right]] = order
            if self.rank[token] < 0:
                self.rank[token], self.parts[token] = order, (tokens[left], tokens[right])
        self.fits: dict[tuple[int, int], bool] = {}
        self.matches = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}
        for token, i in tokens.items():
            self.matches.add_word(token.decode("latin-1"), i)
            self.shorter[i] = next((tokens[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in tokens), -1)
        self.matches.make_automaton()
        # All tokens' bytes in one string, and where each starts.
        size = max([*tokens.values(), *self.special.values()], default=-1) + 1
        table = [b""] * size
        for token, i in [*tokens.items(), *((t.encode(), i) for t, i in self.special.items())]:
            table[i] = token
        self.lengths = list(map(len, table))
        self.offsets = [0, *accumulate(self.lengths)]
        self.bytes = b"".join(table)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, list[int]] = {}

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joint bytes ends in just these two tokens."""
        answer = self.fits.get((left, right))
        if answer is None:
            answer = self.fits[left, right] = self.parts_there(left, right)
        return answer

    def parts_there(self, left: int, right: int) -> bool:
        """Undo merges next to the border, latest first; none of the tokens that met there may have merged earlier."""
        rank, parts, merged = self.rank, self.parts, self.merged
        # ``limit``: merges from this order on came too late to join what meets at the border now.
        limit = 1 << 60
        while True:
            joint = merged.get((left, right))
            if joint is not None and joint < limit:
                return False
            if rank[left] < 0 and rank[right] < 0:
                return True
            # In a tie the left one was merged first, so the right one is undone first.
            if rank[left] > rank[right]:
                limit = rank[left]
                left = parts[left][1]
            else:
                limit = rank[right] + 1
                right = parts[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode()
        whole = self.ids.get(data)
        if whole is not None and len(data) == 1:
            return [whole]
        longest = [-1] * len(data)
        for end, token in self.matches.iter(data.decode("latin-1")):
            start = end + 1 - self.lengths[token]
            longest[start] = token  # later ends are longer
        tokens: list[int] = []
        dead = bytearray(len(data) + 1)  # places from which no tokens lead on
        at, token = 0, longest[0]
        while at < len(data):
            while token >= 0:
                end = at + self.lengths[token]
                if not dead[end] and (not tokens or self.can_follow(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                tokens.append(token)
                at = end
                token = longest[at] if at < len(data) else -1
            else:
                dead[at] = 1
                last = tokens.pop()
                at -= self.lengths[last]
                token = self.shorter[last]
        return tokens

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens that stand in it keep their ids."""
        ids: list[int] = []
        known = self.known
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for piece in PIECES.findall(part):
                found = known.get(piece)
                if found is None:
                    if len(known) >= REMEMBERED or len(self.fits) >= 4 * REMEMBERED:
                        known.clear()
                        self.fits.clear()
                    found = self.encode_piece(piece)
                    if len(piece) < 64:
                        known[piece] = found
                ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that aren't UTF-8 become U+FFFD."""
        offsets, data = self.offsets, self.bytes
        return b"".join([data[offsets[i] : offsets[i + 1]] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def pairs_for(spec: str) -> BytePairs:
    """The tables of a vocabulary, built once for all tasks of a Python worker."""
    return BytePairs(spec)


def encoded(docs: DataFrame, vocabulary: str, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` with ``ids``, the tokens of its ``text``, and ``decoded``, the text made from them.

    ``vocabulary`` is the path of the vocabulary's JSON file on the driver. Null texts count as empty and have no tokens.
    Columns named ``ids`` or ``decoded`` are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    columns = [c for c in (docs.columns if columns is None else columns) if c not in ("ids", "decoded")]
    sent = docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*columns, "text"])])
    kept = [f for f in sent.schema if f.name in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["ids array<int>", "decoded string"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pairs_for(spec.value)
        for block in text_blocks(batches):
            ids = [pairs.encode(text or "") for text in block.column("text").to_pylist()]
            out = [pa.array(ids, pa.list_(pa.int32())), pa.array(list(map(pairs.decode, ids)), pa.string())]
            yield pa.RecordBatch.from_arrays([*(block.column(f.name) for f in kept), *out], [*(f.name for f in kept), "ids", "decoded"])

    return sent.mapInArrow(encode, schema)


def byte_pair_codes(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document of ``documents``, encoded and decoded.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    codes = encoded(read_table(spark, tables_dir, "documents"), vocabulary or vocabulary_file("byte_bpe_50k.json"), ["doc_id"])
    return codes.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )

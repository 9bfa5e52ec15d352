"""Token codes against the tokenizers library, and personal data against plain patterns, on made-up texts."""

import os
import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from kestrel.llm import byte_pair, personal_data, token_store
from kestrel.session import fresh_path

ODD = ["<|endoftext|> x<|endoftext|>", "a" * 3000, "  two  spaces\t\n\n x", "it's १२ 中文 é 🙂", "\x1c\x85 z", "a\x01b \x01 c", "T\u0308. IT'S! don't'' <|ENDOFTEXT|>. é́. \u0130x."]


def test_byte_pairs_equal_the_library(spark, docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = byte_pair.encoded(docs, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.decoded == (texts[row.doc_id] or "")
    pairs = byte_pair.pairs_for(open(path, encoding="utf-8").read())
    mixed = random.Random(5)
    for text in ODD + ["".join(mixed.choices("ab 'st\n1é", k=30)) for _ in range(500)]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text) == ids and pairs.decode(ids) == text
    assert pairs.decode([pairs.ids[b"\xc3"]]) == "�"


def test_stored_tokens_equal_the_library(spark, docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    more = docs.union(spark.createDataFrame([(100 + i, t, None, None) for i, t in enumerate(ODD)], docs.schema))
    out = fresh_path(spark, "test-tokens")
    token_store.write_tokens(more, path, out)
    start = 0
    for row in token_store.read_documents(spark, out).orderBy("doc_id").collect():
        text = texts[row.doc_id] if row.doc_id < 100 else ODD[row.doc_id - 100]
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix():
    ids = np.random.default_rng(1).zipf(1.4, 3000).clip(max=1000).astype(np.uint16)
    matrix = token_store.WaveletMatrix.build(ids, 10)
    assert (matrix.tokens() == ids).all()
    for at in range(0, 3000, 97):
        token = int(ids[at])
        before = int((ids[:at] == token).sum())
        assert (matrix[at], matrix.count(token, at), matrix.find(token, before)) == (token, before, at)


def test_plain_identifiers_match_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    mixed = random.Random(2)
    for _ in range(5000):
        text = "".join(mixed.choices("a1.@ -%5", k=24))
        assert list(personal_data.emails(text)) == [m.span() for m in email.finditer(text)]
        assert [m.span() for m in personal_data.IP.finditer(text)] == [m.span() for m in ip.finditer(text)]


def test_disguised_identifiers(spark):
    # Made-up addresses and numbers.
    cases = {
        "write to jane [at] example (dot) org soon": "email:9:36",
        "jane dot doe at example dot com": "email:0:31",
        "аdmin＠example.com": "email:0:17",
        "call plus four four two zero seven nine four six zero nine": "phone:5:58",
        "card 4111 1111 1111 1111, host 10.0.0.1": "card:5:24,ip:31:39",
        "jane at example.com": "email:0:19", "jane@example dot com": "email:0:20", "jane[at]example.com": "email:0:19",
        "jane@example(dot)com": "email:0:20", "plus 1 212 555 0100": "phone:0:19", "host 10.0.0.one": "ip:5:15",
        "jаne@example": "", "jane＠example.com": "email:0:16", "jane@exam\u00adple.com": "email:0:17",
        "jane dot doe@example.com": "email:0:24,email:9:24", "jаne@example.com": "email:0:16,email:2:16",
        "jane@example.com, one": "email:0:16",
        "we met at noon. dot the i": "", "host 10.0.0.999": "", "": "", None: "",
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_identifiers(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_letters_of_other_widths_and_fonts(spark):
    # Made-up addresses. Places count code points, also of letters outside the basic plane.
    for name in ("ｊａｎｅ", "𝐣𝐚𝐧𝐞", "𝚓𝚊𝚗𝚎", "jаne"):
        text = f"to {name}@example.com now"
        assert personal_data.disguised(text, personal_data.identifiers(text)) == [("email", 3, 19)]


def test_addresses_are_told_from_prose(spark):
    # Made-up names and sentences. The table itself shows that "cheaper" and "printed" are ordinary, and that "rowan" is a name.
    names = ["jane", "rowan", "j.doe", "Kim77"]
    addresses = [f"write {n} {end}" for n in names for end in ("at example.com", "at example dot com", "[at] example [dot] com")] + ["sales at example dot com"]
    prose = [
        "us at www.example.com", "it is available at example.com", "we met at noon.then we left", "look at the dot com", "(cheaper at example.com)",
        "Printed at example.com", "",
    ]
    table = ["Rowan came", "Rowan left", "it was cheaper and printed", "cheaper, printed", "rowan wood is cheaper when printed"]
    rows = spark.createDataFrame(list(enumerate([*addresses, *prose, *table, None])), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_identifiers(rows).collect()}
    assert len(found) == len(addresses) + len(prose) + len(table) + 1
    assert [a for i, a in enumerate(addresses) if found[i] != f"email:{6 * a.startswith('write')}:{len(a)}"] == []
    assert [p for i, p in enumerate(prose, len(addresses)) if found[i]] == []

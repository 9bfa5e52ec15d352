"""Line, passage and document deduplication and decontamination against brute force on made-up texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import decontamination, line_dedup, quality_rules, repeated_passages, simhash


def words(text):
    return (text or "").encode().split()


def test_lines_match_brute_force(docs, texts):
    seen, expected = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            have = set(words(line))
            if not have or not any(5 * len(have & s) >= 4 * len(have | s) for s in seen):
                kept.append(line)
            if have:
                seen.append(have)
        expected[i] = None if text is None else "\n".join(kept)
    got = line_dedup.drop_matching_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_long_lines_that_share_words_by_chance_are_not_compared(spark, monkeypatch):
    random = np.random.default_rng(5)
    lines = [" ".join(f"w{k}" for k in random.choice(20_000, 150, replace=False)) for _ in range(300)]
    compared = []
    later_of = line_dedup.later_of
    monkeypatch.setattr(line_dedup, "later_of", lambda pairs, *rest: compared.append(pairs.count()) or later_of(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate([*lines, lines[7] + " more"])), "doc_id long, text string")
    assert line_dedup.unmatched_lines(docs).count() == 300
    assert sum(compared) < 300


def test_lines_with_one_word_in_common_do_not_meet(spark):
    lines = [" ".join(["shared", *(f"w{i}x{k}" for k in range(9))]) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate([*lines, lines[3] + " more"])), "doc_id long, text string")
    met = line_dedup.shared_lines(line_dedup.distinct_lines(docs).localCheckpoint(), 80, [])
    assert {r.doc_id for r in met.select("doc_id").distinct().collect()} == {3, 200}


@pytest.mark.parametrize("percent", [50, 70, 75, 80, 90])
def test_similar_lines_of_all_sizes_match_brute_force(spark, percent):
    random = np.random.default_rng(percent)
    sets = []
    for _ in range(250):
        base = set(sets[random.integers(len(sets))]) if sets and random.random() < 0.8 else set(random.choice(400, random.integers(1, 40), replace=False).tolist())
        changed = set(random.choice(400, random.integers(0, 2 + len(base) // 5)).tolist())
        sets.append(base ^ changed or {0})
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in sorted(s))) for i, s in enumerate(sets)], "doc_id long, text string")
    expected = {i for i, s in enumerate(sets) if not any(100 * len(s & t) >= percent * len(s | t) for t in sets[:i])}
    assert {r.doc_id for r in line_dedup.unmatched_lines(docs, percent).collect()} == expected


def test_passages_match_brute_force(docs, texts):
    length = 35
    count = Counter(tuple(w[k : k + length]) for w in map(words, texts) for k in range(len(w) - length + 1))
    for row in repeated_passages.drop_repeated(docs, length).collect():
        w = words(texts[row.doc_id])
        gone = {k + j for k in range(len(w) - length + 1) if count[tuple(w[k : k + length])] > 1 for j in range(length)}
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_window_hashes_are_polynomials():
    h = np.arange(1, 60, dtype=np.uint64) * np.uint64(0x123456789ABCDEF)
    same = np.concatenate([h, h])
    for length in (1, 2, 7, 35):
        found = repeated_passages.window_hashes(same, length)
        assert (found[: 59 - length + 1] == found[59:]).all()
        assert len(set(found[:59].tolist())) == 59


def test_bit_planes_count_differences():
    random = np.random.default_rng(3)
    a = random.integers(0, 2**63, 70).astype(np.uint64)
    b = np.array([int(x) ^ sum(1 << int(k) for k in random.choice(64, i % 5, replace=False)) for i, x in enumerate(a)], np.uint64)
    for radius in (0, 1, 2, 3):
        expected = [[(int(x) ^ int(y)).bit_count() <= radius for y in b] for x in a]
        assert simhash.within(a, b, radius).tolist() == expected


def test_near_duplicates_match_brute_force(docs, texts):
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in rows} == {i: (p, group[i]) for i, p in enumerate(prints)}
    first = simhash.keep_first(docs.union(docs))
    assert first.columns == docs.columns
    assert sorted(r.doc_id for r in first.collect()) == sorted(set(group))


def test_contained_items(spark, docs, texts):
    item = " ".join(texts[4].split()[10:30])
    damaged = item.split()[:-2] + ["x", "y"]
    items = [(1, item), (2, item.upper() + "!"), (3, " ".join(damaged)), (4, "a b"), (5, None), (6, ""), (7, "no such words in any text")]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(4, 1): 1.0, (4, 2): 1.0, (4, 3): 14 / 16, (texts.index("a b"), 4): 1.0}
    kept = decontamination.without_items(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 1


def test_contained_items_against_brute_force(spark):
    # Made-up texts over few words, so that items of one word and more stand in several of them; half have no id.
    random = np.random.default_rng(3)
    texts = [" ".join(random.choice(list("abcdefgh"), size)) for size in random.integers(0, 60, 40)] + ["\u6771\u4eac\u90fd\u306b\u4f4f\u3080\u4eba"]
    items = [" ".join(random.choice(list("abcdefgh"), size)) for size in random.integers(0, 9, 40)] + [texts[5][:30], "\u90fd\u306b\u4f4f\u3080", "\u4eac\u90fd x"]
    rows = [(i if i % 2 else None, t) for i, t in enumerate(texts)]
    wanted = []
    for doc_id, text in set(rows):
        words = text.split() if text.isascii() else list(text)
        for i, item in enumerate(items):
            parts = item.split() if item.isascii() else list(item.replace(" ", ""))
            size = min(5, len(parts))
            cut = [{tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if size else set() for w in (words, parts)]
            if cut[1] and len(cut[0] & cut[1]) >= 0.8 * len(cut[1]) - 1e-9:
                wanted.append((doc_id or -1, i, len(cut[1]), len(cut[0] & cut[1])))
    found = decontamination.contained_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    )
    assert sorted((r.doc_id or -1, r.item_id, r.n_shingles, r.n_found) for r in found.collect()) == sorted(wanted)


def test_halves_in_rows_without_ids_are_no_match(spark, texts):
    words = texts[4].split()[:40]
    halves = spark.createDataFrame([(None, " ".join(words[:20])), (None, " ".join(words[20:])), (None, " ".join(words))], "doc_id long, text string")
    items = spark.createDataFrame([(None, " ".join(words))], "item_id long, text string")
    assert [r.containment for r in decontamination.contained_items(halves, items).collect()] == [1.0]
    assert decontamination.without_items(halves, items).count() == 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_matching_lines(none).count() == 0
    assert repeated_passages.drop_repeated(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontamination.contained_items(docs, items).count() == 0


def test_words_with_equal_short_codes_stay_apart(spark):
    # The 32-bit codes of each pair of these words are equal.
    for one, other in [("word6856", "word12651"), ("word50022", "word129536")]:
        codes = spark.createDataFrame([(one,), (other,)], "w string").select(line_dedup.short_code(F.xxhash64("w"))).collect()
        assert codes[0] == codes[1]
        rows = [(1, one), (2, other), (3, f"a b c {one}"), (4, f"a b c {other}"), (5, other)]
        got = line_dedup.drop_matching_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.text for r in got} == {1: one, 2: other, 3: rows[2][1], 4: rows[3][1], 5: ""}


def test_stages_keep_columns_with_any_name(docs, spark):
    names = ["_id", "_kept", "_first", "_counts", "_leak", "a.b", "codes"]
    odd = docs.select("doc_id", "text", "lang", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, "no such item in any text")], "item_id long, text string")
    for kept in (
        line_dedup.drop_matching_lines(odd), quality_rules.keep_good(odd, labels), simhash.keep_first(odd),
        decontamination.without_items(odd, items),
    ):
        rows = kept.collect()
        assert kept.columns == odd.columns and rows and all(row[3:] == tuple(range(len(names))) for row in rows)

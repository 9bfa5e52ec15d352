"""Small exact cases for wiki loading and the text index."""

import datetime
import math
import random
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from kestrel.functions.text import count_substrings
from kestrel.operators import text as tx
from kestrel.sources import text_io, wiki_xml

DUMP = """<mediawiki>
  <siteinfo><sitename>x</sitename></siteinfo>
  <page><title>A</title><id>1</id>
    <revision><id>11</id><contributor><id>7</id></contributor>
      <text xml:space="preserve">alpha &amp; beta</text></revision></page>
  <page><id>2</id><revision><id>12</id><text xml:space="preserve" /></revision></page>
  <page><id>3</id>
    <revision><id>13</id><text>старый текст</text></revision>
    <revision><id>14</id><text>новый текст</text></revision></page>
</mediawiki>
"""


def fragments(spark, pages, when=datetime.datetime(2026, 1, 1), dump="d1", start=0):
    rows = [(start + i, dump, when, x) for i, x in enumerate(pages)]
    return spark.createDataFrame(rows, "fragment_id long, dump_name string, dumped_at timestamp, xml string")


def split_pages(dump):
    return ["<page>" + p.split("</page>")[0] + "</page>" for p in dump.split("<page>")[1:]]


def test_xml_pages_decode_and_last_revision(spark):
    docs = {r.doc_id: r.text for r in wiki_xml.wiki_documents(fragments(spark, split_pages(DUMP))).collect()}
    assert docs == {1: "alpha & beta", 2: "", 3: "новый текст"}


def test_newer_fragment_wins_and_bad_id_is_quarantined(spark):
    old = fragments(spark, ["<page><id>5</id><revision><id>1</id><text>old</text></revision></page>"])
    new = fragments(
        spark,
        ["<page><id>5</id><revision><id>2</id><text>new</text></revision></page>",
         "<page><id>x</id><revision><id>3</id><text>t</text></revision></page>"],
        datetime.datetime(2026, 2, 1), "d2", 10,
    )
    both = old.union(new)
    assert [(r.doc_id, r.text) for r in wiki_xml.wiki_documents(both).collect()] == [(5, "new")]
    assert [r.fragment_id for r in wiki_xml.unparsable_fragments(both).collect()] == [11]


def dump_page(page_id, body, title="T"):
    return f"<page>\n<title>{title}</title><id>{page_id}</id><revision><id>9</id><text a=\"1\">{body}</text></revision>\n</page>\n"


@pytest.mark.parametrize("cut", [64, 101, 500, 1 << 20])
def test_dump_files_read_in_pieces(spark, tmp_path, cut):
    """Wherever a file is cut, each page is read once and the last copy in the newest file wins."""
    files = {
        (1, 7): [dump_page(i, f"old é{i} &lt;page&gt; &lt;/page&gt;") for i in range(40)] + [dump_page(3, "again"), dump_page("x", "no id")],
        (2, 5): [dump_page(i, "б" * i) for i in range(10, 20)] + [dump_page(12, " last \n", "A &amp; b"), dump_page(4, "")],
        (2, 6): [dump_page(15, "larger file id"), "<page><title>t</title><id>16</id><revision><text/></revision></page>"],
        (3, 1): [],
    }
    want = {}
    for (dumped_at, file_id), pages in sorted(files.items()):
        folder = tmp_path / f"dumped_at={dumped_at}" / f"file_id={file_id}"
        folder.mkdir(parents=True)
        content = "<mediawiki>\n<siteinfo/>\n" + "".join(pages) + "</mediawiki>\n"
        (folder / "dump.xml").write_text(content)
        for page in ET.fromstring(content).iter("page"):
            if page.find("id").text.isdigit():
                text = page.findall("revision")[-1].find("text").text or ""
                want[int(page.find("id").text)] = (page.find("title").text, text, file_id)
    spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        scan = wiki_xml.wiki_xml_scan(spark, str(tmp_path))
        assert scan.count() == sum(map(len, files.values()))
        assert cut > 1000 or scan.where("file_id = 7").select(F.spark_partition_id()).distinct().count() > 2
        found = wiki_xml.dump_documents(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(found) == len(want) and {r.doc_id: tuple(r)[1:] for r in found} == want


CORPUS = [(1, "data database data, Data"), (2, "don't stop the data"), (3, "Поиск поиск spark"), (4, "")]


def corpus(spark):
    return spark.createDataFrame(CORPUS, "doc_id long, text string")


def test_substring_and_token_tf(spark):
    docs = corpus(spark)
    sub = {(r.doc_id, r.term): r.tf for r in tx.term_frequency(docs).collect()}
    assert sub == {(1, "data"): 3, (1, "database"): 1, (1, "Data"): 1, (2, "dont"): 1, (2, "stop"): 1,
                   (2, "data"): 1, (3, "Поиск"): 1, (3, "поиск"): 1, (3, "spark"): 1}
    tok = {(r.doc_id, r.term): r.tf for r in tx.term_frequency(docs, "token").collect()}
    assert tok[(1, "data")] == 2


def postings_of(spark, docs, stop_terms, n_docs):
    tf = tx.term_frequency(docs)
    stop = spark.createDataFrame([(t,) for t in stop_terms], "term string")
    kept = tx.stop_word_filter(tf, stop)
    return kept


def test_scores_case_and_stop_list(spark):
    docs = corpus(spark)
    kept = postings_of(spark, docs, [], 4)
    scored = {(r.doc_id, r.term): (r.df, r.score) for r in tx.tfidf(kept, 4).where("word = 'data'").collect()}
    assert {k: round(v[1], 6) for k, v in scored.items()} == {
        (1, "data"): 0.863046, (1, "Data"): 0.287682, (2, "data"): 0.287682}
    assert {v[0] for v in scored.values()} == {3}
    merged = tx.merge_case(kept)
    dfs = tx.document_frequency(merged, 4, merged=True).where("word = 'data'").first()
    assert dfs.df == 2
    kept = postings_of(spark, docs, ["data"], 4)
    rows = tx.tfidf(kept, 4).where("word = 'data'").collect()
    assert [(r.doc_id, r.term, round(r.score, 6)) for r in rows] == [(1, "Data", 1.386294)]


def test_negative_idf_for_one_document(spark):
    docs = corpus(spark).where("doc_id = 1")
    rows = tx.tfidf(postings_of(spark, docs, [], 1), 1).where("word = 'data'").collect()
    assert sorted(round(r.score, 6) for r in rows) == [-2.079442, -0.693147]


def test_cut_to_twenty_lowest_ids(spark):
    docs = spark.createDataFrame(
        [(i, "word " + ("zeta" if i < 25 else "other")) for i in range(30)], "doc_id long, text string"
    )
    top = tx.top_postings(tx.tfidf(tx.term_frequency(docs), 30), 20).where("word = 'zeta'").collect()
    assert sorted(r.doc_id for r in top) == list(range(20))
    assert {round(r.score, 6) for r in top} == {round(math.log(30 / 25), 6)}
    index = tx.inverted_index(tx.top_postings(tx.tfidf(tx.term_frequency(docs), 30), 20))
    row = index.where("word = 'zeta'").first()
    assert row.df == 25 and [p.doc_id for p in row.postings] == list(range(20))


def test_tokens_punctuation_and_length(spark):
    docs = spark.createDataFrame([(1, "don't R&D «ёлка» ab—c\tabc\u000bdefg  x.y.z.w")], "doc_id long, text string")
    terms = [r.term for r in tx.tokenize(docs).orderBy("position").collect()]
    assert terms == ["dont", "«ёлка»", "ab—c", "abc\u000bdefg", "xyzw"]


@pytest.mark.parametrize("k", [1, 3])
def test_top_terms_ties_by_term(spark, k):
    tf = spark.createDataFrame([(1, "bbbb", 2), (1, "aaaa", 2), (2, "cccc", 1)], "doc_id long, term string, tf long")
    top = tx.top_terms(tx.corpus_term_frequency(tf), k).collect()
    assert [r.term for r in top] == ["aaaa", "bbbb", "cccc"][:k]


def test_substring_counts_equal_a_search_for_each_term():
    mixed = random.Random(8)
    for _ in range(300):
        text = "".join(mixed.choices("aab\u0431 ,\n", k=60))
        terms = list({t for t in ("".join(mixed.choices("aab\u0431", k=mixed.randint(1, 4))) for _ in range(12))})
        assert count_substrings(text, terms) == [max(1, text.count(t)) for t in terms]
    assert count_substrings("x", []) == []


def test_search_ranks_by_the_sum_of_scores(spark):
    index = spark.createDataFrame(
        [("alpha", [(1, 2.0), (2, 1.0), (2, 1.5)]), ("beta", [(3, 2.5), (1, -0.5)])],
        "word string, postings array<struct<doc_id:long, score:double>>",
    )
    queries = spark.createDataFrame(
        [(1, "Alpha, alpha be-ta"), (9, "ALPHA"), (8, "unknown"), (7, None)], "query_id long, text string"
    )
    found = sorted(tuple(r) for r in tx.search(index, queries).collect())
    assert found == [(1, 1, 2, 2.5), (1, 2, 3, 2.5), (1, 3, 1, 1.5), (9, 1, 2, 2.5), (9, 2, 1, 2.0)]
    assert tx.search(index, queries, own=False).where("query_id = found_doc_id").count() == 0


def test_index_lines(spark):
    index = spark.createDataFrame(
        [("\u0431eta", [(5, -1e-9), (6, 12345678.25)]), ("alpha", [(7, 1 / 3)])], "word string, postings array<struct<doc_id:long, score:double>>"
    )
    lines = [r.line for r in text_io.index_lines(index).collect()]
    assert lines == ["(alpha, [<7, 0.333333>])", "(\u0431eta, [<5, 0.000000>, <6, 12345678.250000>])"]

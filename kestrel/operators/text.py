"""Text indexing over a documents table ``(doc_id, text)``.

A *term* is a cleaned, case-sensitive token; a *word* is a lower-cased term.
Term frequency (tf) is, by default, the number of non-overlapping occurrences
of the term in the raw text, raised to 1, so ``data`` also counts inside
``database``; ``tf_mode="token"`` counts whole tokens instead. Case is folded
last: de-duplication and the stop list see the original case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import MIN_TERM_LENGTH, clean_terms, substring_counts


def document_count(docs: DataFrame) -> DataFrame:
    """``(n_docs)``: all documents, empty ones included."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def with_terms(docs: DataFrame, min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """Add ``terms``, the array of kept terms in text order."""
    return docs.withColumn("terms", clean_terms(F.col("text"), min_length))


def tokenize(docs: DataFrame, min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """``(doc_id, position, term)``: every kept term, numbered from 0 in text order."""
    return with_terms(docs, min_length).select(
        "doc_id", F.posexplode("terms").alias("position", "term")
    ).withColumn("position", F.col("position").cast("int"))


def document_terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, term, occurrences)``: distinct terms of each document and their token counts."""
    return (
        tokenize(docs)
        .groupBy("doc_id", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def term_frequency(docs: DataFrame, tf_mode: str = "substring") -> DataFrame:
    """``(doc_id, term, tf)`` for each distinct term of each document.

    Substring counts are taken inside the row, before the explode, so the text
    is never copied or shuffled per term.
    """
    if tf_mode == "token":
        return document_terms(docs).select("doc_id", "term", F.col("occurrences").alias("tf"))
    if tf_mode != "substring":
        raise ValueError(f"unknown tf_mode {tf_mode!r}")
    distinct = F.array_distinct(clean_terms(F.col("text")))
    return docs.select("doc_id", F.inline(substring_counts(F.col("text"), distinct)))


def corpus_term_frequency(tf: DataFrame) -> DataFrame:
    """``(term, total_tf, docs)``: tf summed over the corpus, case kept."""
    return tf.groupBy("term").agg(
        F.sum("tf").alias("total_tf"), F.count(F.lit(1)).alias("docs")
    )


def top_terms(corpus_tf: DataFrame, k: int = 20) -> DataFrame:
    """``(term, total_tf, rank)``: the ``k`` most frequent terms, ties by term."""
    order = [F.desc("total_tf"), F.asc("term")]
    top = corpus_tf.orderBy(*order).limit(k)
    return top.select(
        "term", "total_tf", F.row_number().over(Window.orderBy(*order)).alias("rank")
    )


def stop_word_filter(tf: DataFrame, stop: DataFrame) -> DataFrame:
    """Drop postings whose term is in ``stop`` (column ``term``), case-sensitively.

    A derived stop list is a top-k, so its size estimate is small and Spark
    broadcasts it; a large list given by a caller is joined by shuffle
    instead, because no broadcast is forced.
    """
    return tf.join(stop.select("term").distinct(), "term", "left_anti")


def with_word(tf: DataFrame) -> DataFrame:
    return tf.withColumn("word", F.lower(F.col("term")))


def merge_case(tf: DataFrame) -> DataFrame:
    """``(doc_id, word, tf)``: postings with the same document and word summed."""
    return with_word(tf).groupBy("doc_id", "word").agg(F.sum("tf").alias("tf"))


def document_frequency(tf: DataFrame, n_docs: int, merged: bool = False) -> DataFrame:
    """``(word, df, idf)`` with ``idf = ln(N / df)``, unsmoothed.

    Without ``merged``, df counts postings per word, so ``Data`` and ``data`` in
    one document add two and idf may be negative.
    """
    keyed = tf if merged else with_word(tf)
    return keyed.groupBy("word").agg(F.count(F.lit(1)).alias("df")).withColumn(
        "idf", F.log(F.lit(float(n_docs)) / F.col("df"))
    )


def tfidf(tf: DataFrame, n_docs: int) -> DataFrame:
    """``(word, doc_id, term, tf, score)``: every posting scored as ``tf * idf``."""
    dfs = document_frequency(tf, n_docs)
    return with_word(tf).join(dfs, "word").select(
        "word", "doc_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("score"), "df"
    )


def top_postings(scored: DataFrame, n: int = 20, order_cols: list[str] | None = None) -> DataFrame:
    """Keep the ``n`` postings with the highest tf per word, adding ``rank``.

    Ranking by tf, then ``doc_id``, then ``term``. A literal limit lets Spark cut
    each word to ``n`` rows inside every task before the shuffle, so a frequent
    word never brings all its postings to one task.
    """
    extra = ["term"] if order_cols is None else order_cols
    order = [F.desc("tf"), F.asc("doc_id")] + [F.asc(c) for c in extra]
    w = Window.partitionBy("word").orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_scored(tf: DataFrame, n_docs: int, n: int = 20) -> DataFrame:
    """The ``n`` postings with the highest tf per word, scored as ``tf * idf``.

    The score has no part in the ranking, so each word is cut to ``n`` postings before
    df, which counts all of them, is joined.
    """
    top = top_postings(with_word(tf), n)
    return top.join(document_frequency(tf, n_docs), "word").withColumn("score", F.col("tf") * F.col("idf"))


def inverted_index(top: DataFrame) -> DataFrame:
    """``(word, df, postings)``: the kept postings of each word in rank order."""
    grouped = top.groupBy("word").agg(
        F.first("df").alias("df"),
        F.sort_array(F.collect_list(F.struct("rank", "doc_id", "score"))).alias("p"),
    )
    return grouped.select(
        "word",
        "df",
        F.transform("p", lambda e: F.struct(e["doc_id"].alias("doc_id"), e["score"].alias("score"))).alias(
            "postings"
        ),
    )


def search(index: DataFrame, queries: DataFrame, own: bool = True) -> DataFrame:
    """``(query_id, rank, found_doc_id, score)``: the documents that the index holds under the words of each query.

    ``index`` is ``(word, postings)`` and ``queries`` ``(query_id, text)``. A query's distinct terms are cleaned and lower-cased
    like those of documents. A document's score is the sum over all its postings under them; ranks go by the score to six places,
    then by ``doc_id``. Each word brings at most the postings that the index kept for it. Without ``own``, a query
    doesn't find the document whose id it has.
    """
    words = queries.select("query_id", F.explode(F.array_distinct(F.transform(clean_terms(F.col("text")), F.lower))).alias("word"))
    found = words.join(index.select("word", "postings"), "word").select("query_id", F.inline("postings"))
    found = found if own else found.where("query_id <> doc_id")
    scored = found.groupBy("query_id", F.col("doc_id").alias("found_doc_id")).agg(F.sum("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 6)), "found_doc_id")
    return scored.select("query_id", F.row_number().over(best).alias("rank"), "found_doc_id", "score")


def document_length_stats(docs: DataFrame) -> DataFrame:
    """``(doc_id, chars, terms, distinct_terms, words)`` per document, computed in the row."""
    t = with_terms(docs)
    return t.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("chars"),
        F.size("terms").cast("bigint").alias("terms"),
        F.size(F.array_distinct("terms")).cast("bigint").alias("distinct_terms"),
        F.size(F.array_distinct(F.transform("terms", F.lower))).cast("bigint").alias("words"),
    )

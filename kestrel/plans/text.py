"""Text-index jobs over the ``wiki_page_xml`` fragments of a tables folder.

Documents are loaded once per job and checkpointed, as are the substring term
frequencies, which are the expensive part; the stop list and N are derived
from the same load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import sketches
from kestrel.operators import text as tx
from kestrel.session import materialize, output_path, read_table
from kestrel.sources import text_io, wiki_xml
from kestrel.sources.versioned_table import VersionedTable


def _fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wiki_page_xml")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(
        wiki_xml.wiki_documents(_fragments(spark, tables_dir)).select("doc_id", "title", "text")
    )


@dataclass
class Corpus:
    docs: DataFrame
    n_docs: int
    tf: DataFrame

    def stop_terms(self, k: int = 20) -> DataFrame:
        return tx.top_terms(tx.corpus_term_frequency(self.tf), k)

    def postings(self, k: int = 20) -> DataFrame:
        """Postings without the stop terms.

        The stop list has at most ``k`` rows, so it is computed once and
        kept as a small local table; the postings feed several branches of
        the index plan, which would otherwise each repeat the corpus-wide
        aggregation behind it.
        """
        stop = self.stop_terms(k)
        local = self.tf.sparkSession.createDataFrame(stop.collect(), stop.schema)
        return tx.stop_word_filter(self.tf, local)


def load_corpus(spark: SparkSession, tables_dir: str) -> Corpus:
    docs = _docs(spark, tables_dir)
    n_docs = docs.count()
    tf = materialize(tx.term_frequency(docs))
    return Corpus(docs, n_docs, tf)


def wiki_pages_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load fragments into a documents table, merged dump by dump in dump order.

    Fragments without a page id go to a quarantine table. Each dump is one
    committed merge, where a page's newer fragment replaces the stored one.
    """
    fragments = _fragments(spark, tables_dir)
    wiki_xml.unparsable_fragments(fragments).write.mode("overwrite").parquet(
        output_path(spark, tables_dir, "wiki_quarantine")
    )
    pages = materialize(
        wiki_xml.parse_pages(fragments).where(F.col("doc_id").isNotNull()).select(
            "doc_id", "title", wiki_xml.last_revision_text(F.col("revisions")).alias("text"),
            "dump_name", "dumped_at", "fragment_id",
        )
    )
    dumps = pages.groupBy("dump_name").agg(F.max("dumped_at").alias("at"), F.count(F.lit(1)).alias("n")).orderBy("at", "dump_name").collect()
    table = VersionedTable(spark, output_path(spark, tables_dir, "wiki_documents"))
    for dump in dumps:
        batch = pages.where(F.col("dump_name") == dump["dump_name"])

        def build(current, batch=batch):
            rows = batch if current is None else current.unionByName(batch)
            chosen = rows.groupBy("doc_id").agg(
                F.max_by(
                    F.struct("title", "text", "dump_name", "dumped_at", "fragment_id"),
                    F.struct("dumped_at", "fragment_id"),
                ).alias("d")
            )
            return chosen.select("doc_id", "d.*")

        # A dump that has grown since is merged again; the newest fragment wins either way.
        table.merge(f"{dump['dump_name']}-{dump['n']}", build)
    return table.current().select(*wiki_xml.DOC_COLUMNS)


def wiki_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision in the dumps with its page and time."""
    return wiki_xml.revisions(_fragments(spark, tables_dir))


def wiki_document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents, written as one labelled text line."""
    docs = wiki_xml.wiki_documents(_fragments(spark, tables_dir)).select("doc_id")
    path = output_path(spark, tables_dir, "wiki_document_count")
    text_io.labelled_value_sink(tx.document_count(docs), "n_docs", path)
    return text_io.labelled_value_read(spark, path, "n_docs", "bigint")


def page_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept terms of every document with their position."""
    docs = wiki_xml.wiki_documents(_fragments(spark, tables_dir))
    return tx.tokenize(docs)


def document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms of every document with their token counts."""
    return tx.document_terms(wiki_xml.wiki_documents(_fragments(spark, tables_dir)))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Substring term frequency of every distinct term of every document."""
    return tx.term_frequency(wiki_xml.wiki_documents(_fragments(spark, tables_dir)))


def term_frequency_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-token term frequency."""
    return tx.term_frequency(wiki_xml.wiki_documents(_fragments(spark, tables_dir)), "token")


def corpus_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total substring tf and document count of every term."""
    return tx.corpus_term_frequency(term_frequency(spark, tables_dir))


def stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent terms by total substring tf."""
    return tx.top_terms(corpus_term_frequency(spark, tables_dir), 20)


def postings_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings that survive the derived stop list."""
    return load_corpus(spark, tables_dir).postings().select("doc_id", "term", "tf")


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """df and idf per lower-cased word over the remaining postings."""
    c = load_corpus(spark, tables_dir)
    return tx.document_frequency(c.postings(), c.n_docs)


def tfidf_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every remaining posting scored as tf times idf."""
    c = load_corpus(spark, tables_dir)
    return tx.tfidf(c.postings(), c.n_docs).drop("df")


def top_postings_per_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest-tf postings of every word."""
    c = load_corpus(spark, tables_dir)
    top = tx.top_scored(c.postings(), c.n_docs, 20)
    return top.select("word", "rank", "doc_id", "term", "tf", "score")


def _stored_index(spark: SparkSession, tables_dir: str, corpus: Corpus, name: str) -> DataFrame:
    """The index of a corpus, written as the table ``name`` and read back."""
    path = output_path(spark, tables_dir, name)
    tx.inverted_index(tx.top_scored(corpus.postings(), corpus.n_docs, 20)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def inverted_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole index: persisted as a table and written as one text line per word."""
    stored = _stored_index(spark, tables_dir, load_corpus(spark, tables_dir), "inverted_index")
    text_io.index_text_sink(stored, output_path(spark, tables_dir, "inverted_index_text"))
    return stored


def inverted_index_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index written as lines ``(word, [<doc_id, score>, ...])`` in word order, read back with their numbers."""
    index = _stored_index(spark, tables_dir, load_corpus(spark, tables_dir), "inverted_index_of_lines")
    path = output_path(spark, tables_dir, "inverted_index_lines")
    text_io.index_lines(index).write.mode("overwrite").text(path)
    numbered = text_io.line_numbers(text_io.placed_lines(spark, path), [], "line_no")
    return numbered.select((F.col("line_no") + 1).alias("line_no"), F.col("value").alias("line"))


def title_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages related to each page: those that the index finds under the words of its title, best first."""
    corpus = load_corpus(spark, tables_dir)
    index = _stored_index(spark, tables_dir, corpus, "inverted_index_of_titles")
    titles = corpus.docs.select(F.col("doc_id").alias("query_id"), F.col("title").alias("text"))
    return tx.search(index, titles, own=False).withColumnRenamed("query_id", "doc_id")


def inverted_index_case_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index variant that sums tf per (document, word) after stopping."""
    c = load_corpus(spark, tables_dir)
    merged = tx.merge_case(c.postings())
    dfs = tx.document_frequency(merged, c.n_docs, merged=True)
    top = tx.top_postings(merged, 20, order_cols=[]).join(dfs, "word")
    index = tx.inverted_index(top.withColumn("score", F.col("tf") * F.col("idf")))
    path = output_path(spark, tables_dir, "inverted_index_case_merged")
    index.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def document_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters, kept terms, distinct terms and distinct words per document."""
    return tx.document_length_stats(wiki_xml.wiki_documents(_fragments(spark, tables_dir)))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimates of distinct terms and distinct lower-cased words."""
    tokens = tx.tokenize(wiki_xml.wiki_documents(_fragments(spark, tables_dir)))
    return tokens.withColumn("word", F.lower("term")).agg(
        sketches.approx_distinct("term", 16).alias("est_terms"),
        sketches.approx_distinct("word", 16).alias("est_words"),
    )


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 4000, limit: int = 100) -> DataFrame:
    """Most frequent tokens from one Misra-Gries pass over the kept terms.

    With ``k`` counters an estimate undercounts by at most ``M / (k + 1)``.
    Estimates of at least 0.0015 M are reported, which keeps every term at
    0.002 M and none below 0.001 M when ``k >= 2000``.
    """
    tokens = tx.tokenize(wiki_xml.wiki_documents(_fragments(spark, tables_dir)))
    est, total = sketches.frequent_items(tokens, "term", k)
    return (
        est.where(F.col("est") >= F.lit(0.0015 * total))
        .orderBy(F.desc("est"), "term")
        .limit(limit)
        .select("term", F.col("est").alias("est_count"))
    )

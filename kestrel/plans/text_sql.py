"""Reference SQL (DuckDB dialect) stating what the text-index jobs return.

Pages are read with regular expressions: the first ``<id>`` of a fragment is
the page id, and the last ``<text>`` element is the body of the last revision.
Bodies are entity-escaped, so they hold no ``<``.
"""

# The five predefined XML entities with their characters; &amp; is decoded last.
XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]


def _decode_xml(expr: str) -> str:
    for entity, char in XML_ENTITIES:
        literal = char.replace("'", "''")
        expr = f"replace({expr}, '{entity}', '{literal}')"
    return expr


DOCUMENTS = f"""
WITH frag AS (
  SELECT fragment_id, dump_name, dumped_at,
         TRY_CAST(regexp_extract(xml, '<id>\\s*([0-9]+)\\s*</id>', 1) AS BIGINT) AS doc_id,
         regexp_extract(xml, '<title>([^<]*)</title>', 1) AS title,
         regexp_extract_all(xml, '<text[^>]*?(?:/>|>([^<]*)</text>)', 1) AS bodies
  FROM wiki_page_xml
), dec AS (
  SELECT *, {_decode_xml("coalesce(bodies[-1], '')")} AS text, {_decode_xml('title')} AS title_text
  FROM frag WHERE doc_id IS NOT NULL
), docs AS (
  SELECT doc_id, arg_max(text, (dumped_at, fragment_id)) AS text,
         arg_max(title_text, (dumped_at, fragment_id)) AS title,
         arg_max(dump_name, (dumped_at, fragment_id)) AS dump_name
  FROM dec GROUP BY doc_id
), toks AS (
  SELECT doc_id, text,
         list_filter(regexp_split_to_array(regexp_replace(text, '[[:punct:]]', '', 'g'),
                                           '[ \\t\\n\\r\\f]+'), lambda x: length(x) >= 4) AS terms
  FROM docs
), tf AS (
  SELECT doc_id, term,
         greatest(1, (length(text) - length(replace(text, term, ''))) // length(term)) AS tf
  FROM (SELECT doc_id, text, unnest(list_distinct(terms)) AS term FROM toks)
), stop AS (
  SELECT term FROM (SELECT term, sum(tf) AS total_tf FROM tf GROUP BY term)
  ORDER BY total_tf DESC, term LIMIT 20
), kept AS (
  SELECT doc_id, term, tf, lower(term) AS word FROM tf WHERE term NOT IN (SELECT term FROM stop)
), n AS (SELECT count(*) AS n FROM docs)
, wdf AS (SELECT word, count(*) AS df, ln((SELECT n FROM n) / count(*)) AS idf FROM kept GROUP BY word)
"""

WIKI_PAGES_LOAD = DOCUMENTS + "SELECT doc_id, title, text, dump_name FROM docs"

WIKI_DOCUMENT_COUNT = DOCUMENTS + "SELECT count(*) AS n_docs FROM docs"

PAGE_TOKENS = DOCUMENTS + """
SELECT doc_id, CAST(pos - 1 AS INTEGER) AS position, term
FROM (SELECT doc_id, unnest(terms) AS term, unnest(generate_series(1, len(terms))) AS pos FROM toks)
"""

DOCUMENT_TERMS = DOCUMENTS + """
SELECT doc_id, term, count(*) AS occurrences FROM (SELECT doc_id, unnest(terms) AS term FROM toks)
GROUP BY doc_id, term
"""

TERM_FREQUENCY = DOCUMENTS + "SELECT doc_id, term, tf FROM tf"

TERM_FREQUENCY_TOKENS = DOCUMENTS + """
SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(terms) AS term FROM toks)
GROUP BY doc_id, term
"""

CORPUS_TERM_FREQUENCY = DOCUMENTS + """
SELECT term, CAST(sum(tf) AS BIGINT) AS total_tf, count(*) AS docs FROM tf GROUP BY term
"""

STOP_TERMS = DOCUMENTS + """
SELECT term, total_tf, CAST(row_number() OVER (ORDER BY total_tf DESC, term) AS INTEGER) AS rank
FROM (SELECT term, CAST(sum(tf) AS BIGINT) AS total_tf FROM tf GROUP BY term)
ORDER BY total_tf DESC, term LIMIT 20
"""

POSTINGS_AFTER_STOP = DOCUMENTS + "SELECT doc_id, term, tf FROM kept"

WORD_DOCUMENT_FREQUENCY = DOCUMENTS + "SELECT word, df, idf FROM wdf"

TFIDF_POSTINGS = DOCUMENTS + """
SELECT k.word, k.doc_id, k.term, k.tf, k.tf * w.idf AS score FROM kept k JOIN wdf w USING (word)
"""

TOP_POSTINGS_PER_WORD = DOCUMENTS + """
SELECT word, CAST(rank AS INTEGER) AS rank, doc_id, term, tf, score FROM (
  SELECT k.word, k.doc_id, k.term, k.tf, k.tf * w.idf AS score,
         row_number() OVER (PARTITION BY k.word ORDER BY k.tf DESC, k.doc_id, k.term) AS rank
  FROM kept k JOIN wdf w USING (word)) WHERE rank <= 20
"""

# The 20 postings of each word, as both of the queries below use them.
INDEX = DOCUMENTS + """
, idx AS (
  SELECT word, rank, doc_id, score FROM (
    SELECT k.word, k.doc_id, k.tf * w.idf AS score,
           row_number() OVER (PARTITION BY k.word ORDER BY k.tf DESC, k.doc_id, k.term) AS rank
    FROM kept k JOIN wdf w USING (word)) WHERE rank <= 20
)
"""

INVERTED_INDEX_TEXT = INDEX + """
SELECT row_number() OVER (ORDER BY encode(word)) AS line_no, '(' || word || ', [' || entries || '])' AS line FROM (
  SELECT word, string_agg(
    '<' || doc_id || ', ' || replace(printf('%.6f', score), '-0.000000', '0.000000') || '>', ', ' ORDER BY rank) AS entries
  FROM idx GROUP BY word)
"""

TITLE_SEARCH = INDEX + """
, title_words AS (
  SELECT DISTINCT doc_id, lower(term) AS word FROM (
    SELECT doc_id, unnest(regexp_split_to_array(regexp_replace(title, '[[:punct:]]', '', 'g'), '[ \\t\\n\\r\\f]+')) AS term
    FROM docs) WHERE length(term) >= 4
), found AS (
  SELECT t.doc_id, i.doc_id AS found_doc_id, sum(score) AS score
  FROM title_words t JOIN idx i USING (word) WHERE t.doc_id <> i.doc_id GROUP BY ALL
)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, found_doc_id) AS INTEGER) AS rank,
       found_doc_id, score
FROM found
"""

DOCUMENT_LENGTH_STATS = DOCUMENTS + """
SELECT doc_id, CAST(length(text) AS BIGINT) AS chars, CAST(len(terms) AS BIGINT) AS terms,
       CAST(len(list_distinct(terms)) AS BIGINT) AS distinct_terms,
       CAST(len(list_distinct(list_transform(terms, lambda x: lower(x)))) AS BIGINT) AS words
FROM toks
"""

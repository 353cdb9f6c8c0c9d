"""DuckDB reference queries for the parts of the corpus query results that can be expressed in SQL."""

TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(texts.words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

ARCHIVE_RECORDS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""

BENCHMARK_SEARCH_HITS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (SELECT is_item, id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
                UNION ALL SELECT true, item_id, text FROM benchmark))
    GROUP BY ALL
), held AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY id) AS n,
        count(DISTINCT id) OVER () AS documents, sum(tf) OVER () AS occurrences
    FROM terms WHERE NOT is_item
), gains AS (
    SELECT doc_id, term, floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // occurrences))) AS gain
    FROM held
), scores AS (
    SELECT id AS item_id, doc_id, sum(tf * gain)::BIGINT AS score
    FROM terms JOIN gains USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

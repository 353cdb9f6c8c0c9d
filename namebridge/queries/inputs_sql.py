"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

IS_UNLINKED = "coalesce(qid, '') IN ('', 'NIL')"
IS_PUBLISHABLE = "entity_type NOT IN ('ADDRESS', 'CARDINAL', 'DATE', 'MONEY', 'ORDINAL', 'PERCENT', 'QUANTITY', 'TIME')"
PAGE_KEY_EXPR = "doc_id || '_' || coalesce(pg::VARCHAR, 'None')"

ENTITY_TYPE_EXPR = """
    CASE WHEN instance_of = 'human' THEN 'PERSON'
         WHEN instance_of IN ('agency', 'company', 'party') THEN 'ORG'
         WHEN instance_of IN ('country', 'province', 'county', 'town') THEN 'GPE'
         WHEN instance_of = 'river' THEN 'LOC'
         WHEN instance_of = 'office' THEN 'TITLE'
         WHEN instance_of = 'disease' THEN 'MED'
         WHEN instance_of = 'holiday' THEN 'DATE'
         ELSE 'MISC' END"""

READY_PAGES_CTE = rf"""
ready AS (
    SELECT {PAGE_KEY_EXPR} AS page_key, page_id, collection, doc_id, doc_date, replace(body, '\n', ' ') AS text
    FROM doc_pages
    WHERE length(text) < 1000000
    QUALIFY row_number() OVER (PARTITION BY page_key ORDER BY page_id) = 1
)"""

SNAPSHOT_CTE = """
cards AS (
    SELECT qid, coalesce(label, qid) AS label, coalesce(description, '') AS description, sitelinks FROM source_items
),
classes AS (
    SELECT c.qid, min(coalesce(i.label, c.claim_value)) AS instance_of, bool_or(c.claim_value = 'Q5') AS human
    FROM source_claims c LEFT JOIN source_items i ON i.qid = c.claim_value
    WHERE c.truthy AND c.prop = 'P31'
    GROUP BY c.qid
),
english AS (
    SELECT DISTINCT qid, a.text AS label, sitelinks
    FROM (SELECT qid, sitelinks, unnest(aliases) AS a FROM source_items)
    WHERE a.lang = 'en' AND a.text IS NOT NULL
)"""

EDGES_CTE = """
edges AS (
    SELECT DISTINCT qid, reln_type, reln_id, try_cast(qid[2:] AS BIGINT) AS head,
           try_cast(reln_id[2:] AS BIGINT) AS tail
    FROM relation_rows
    WHERE regexp_full_match(qid, 'Q[1-9][0-9]{0,17}') AND regexp_full_match(reln_id, 'Q[1-9][0-9]{0,17}')
)"""


def candidates(
    entities_table: str = "kb_entities",
    aliases_table: str = "kb_aliases",
    order: str = "alias_id",
) -> str:
    """Build the ``options`` CTE, which lists the ordered candidate entities for each valid alias."""
    return f"""
options AS (
    SELECT a.label AS entity_name, a.qid,
           (row_number() OVER (PARTITION BY a.label ORDER BY min(a.{order})))::INT AS candidate_no,
           (count(*) OVER (PARTITION BY a.label))::INT AS candidates
    FROM {aliases_table} a LEFT JOIN {entities_table} e ON e.qid = a.qid
    WHERE a.label <> ''
    GROUP BY a.label, a.qid, e.qid
    QUALIFY bool_and(e.qid IS NOT NULL) OVER (PARTITION BY a.label)
)"""


CANDIDATES_CTE = candidates()


def dictionary_matches_cte(texts_table: str = "ready") -> str:
    """Build the ``spans`` CTE, which holds the leftmost-longest matches of the aliases in ``options``.

    ``texts_table`` must have ``page_key`` and ``text`` columns. The enclosing query must use WITH RECURSIVE.
    """
    return rf"""
units AS (
    SELECT page_key, n, unit, regexp_matches(unit, '[\pL\pN]') AS is_word,
           (sum(length(unit)) OVER (PARTITION BY page_key ORDER BY n) - length(unit))::INT AS start
    FROM (SELECT page_key, unnest(cut) AS unit, generate_subscripts(cut, 1) AS n
          FROM (SELECT page_key, regexp_extract_all(text, '(?s)[\pL\pN]+|.') AS cut FROM {texts_table}))
),
bounded AS MATERIALIZED (
    SELECT *, NOT lag(is_word, 1, false) OVER w AS may_start, NOT lead(is_word, 1, false) OVER w AS may_end
    FROM units WINDOW w AS (PARTITION BY page_key ORDER BY n)
),
searched AS (SELECT DISTINCT entity_name, candidates FROM options WHERE regexp_matches(entity_name, '[\pL\pN]')),
beginnings AS MATERIALIZED (
    SELECT DISTINCT entity_name[:unnest(generate_series(1, length(entity_name)))] AS stretch FROM searched
),
stretches AS (
    SELECT page_key, start, n, unit AS stretch, may_end FROM bounded WHERE may_start AND unit IN (FROM beginnings)
    UNION ALL
    SELECT s.page_key, s.start, u.n, s.stretch || u.unit, u.may_end
    FROM stretches s JOIN bounded u ON u.page_key = s.page_key AND u.n = s.n + 1
    WHERE s.stretch || u.unit IN (FROM beginnings)
),
found AS (
    SELECT page_key, start AS span_start, (start + length(stretch))::INT AS span_end, entity_name, candidates
    FROM stretches JOIN searched ON entity_name = stretch WHERE may_end
),
spans AS (
    SELECT page_key, unnest(list_reduce(
        list([struct_pack(span_start, span_end, entity_name, candidates)] ORDER BY span_start, span_end DESC),
        lambda kept, next: if(next[1].span_start >= kept[-1].span_end, kept || next, kept)), recursive := true)
    FROM (SELECT *, sum(opens) OVER (PARTITION BY page_key ORDER BY span_start) AS cluster
          FROM (SELECT *, coalesce(span_start >= max(span_end) OVER (PARTITION BY page_key ORDER BY span_start
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)::INT AS opens FROM found))
    GROUP BY page_key, cluster
)"""


SENTENCES_CTE = r"""
sentences AS (
    SELECT page_key, n::INT AS sentence_no, (sum(length(sentence)) OVER w - length(sentence))::INT AS span_start,
           (sum(length(sentence)) OVER w)::INT AS span_end, sentence
    FROM (SELECT page_key, unnest(cut) AS sentence, generate_subscripts(cut, 1) AS n
          FROM (SELECT page_key, regexp_extract_all(text, '(?s).*?(?:[.!?][ \t\r\n]+|$)') AS cut FROM ready))
    WHERE sentence <> ''
    WINDOW w AS (PARTITION BY page_key ORDER BY n)
)"""


def tokenize_sql(text_expr: str) -> str:
    """Build a SQL expression that splits text into a list of lowercase tokens."""
    return rf"list_transform(regexp_extract_all({text_expr}, '[\pL\pN]+'), lambda word: lower(word))"


def vector_sums_sql(texts_table: str) -> str:
    """Build a subquery that counts the in-vocabulary words of each distinct ``text`` and sums their vectors.

    Texts with no in-vocabulary words are omitted.
    """
    dimensions = range(1, 301)
    return f"""(
    SELECT text, count(*)::INT AS known_words, [{", ".join(f"sum(x{dim})" for dim in dimensions)}] AS total
    FROM (SELECT text, unnest({tokenize_sql("text")}) AS word FROM (SELECT DISTINCT text FROM {texts_table}))
    JOIN (SELECT word, {", ".join(f"vector[{dim}] AS x{dim}" for dim in dimensions)} FROM word_vectors) USING (word)
    GROUP BY text)"""


def scored_spans_cte(entities_table: str = "kb_entities") -> str:
    """Build the ``scored`` (every candidate for each row of ``spans``) and ``links`` (chosen, publishable) CTEs."""
    return f"""{SENTENCES_CTE},
contexts AS (
    SELECT page_key, m.span_start, string_agg(sentence, '' ORDER BY sentence_no) AS text
    FROM (SELECT m.page_key, m.span_start, unnest(range(a.sentence_no - 1, b.sentence_no + 2)) AS sentence_no
          FROM spans m
          ASOF JOIN sentences a ON a.page_key = m.page_key AND m.span_start >= a.span_start
          ASOF JOIN sentences b ON b.page_key = m.page_key AND m.span_end > b.span_start
          WHERE m.candidates > 1) m
    JOIN sentences USING (page_key, sentence_no)
    GROUP BY ALL
),
meanings AS (
    SELECT qid, coalesce(description, 'No description') AS text, {ENTITY_TYPE_EXPR} AS entity_type FROM {entities_table}
),
sums AS {vector_sums_sql("(SELECT text FROM contexts UNION ALL SELECT text FROM meanings)")},
likeness AS (
    SELECT m.*, o.qid, o.candidate_no, e.entity_type, 1 / m.candidates AS prior,
           coalesce(list_dot_product(x.total, y.total) / nullif(sqrt(
               list_dot_product(x.total, x.total) * list_dot_product(y.total, y.total)), 0), 0) AS s
    FROM spans m JOIN options o USING (entity_name) JOIN meanings e USING (qid)
    LEFT JOIN contexts c USING (page_key, span_start)
    LEFT JOIN sums x ON x.text = c.text
    LEFT JOIN sums y ON y.text = e.text
),
scored AS (
    SELECT *, candidate_no = min(candidate_no) FILTER (near) OVER (PARTITION BY page_key, span_start) AS chosen
    FROM (SELECT *, prior + s - prior * s AS score,
                 score >= max(score) OVER (PARTITION BY page_key, span_start) - 1e-9 AS near FROM likeness)
),
links AS (
    SELECT page_key, span_start, span_end, entity_name, entity_type, qid FROM scored WHERE chosen AND {IS_PUBLISHABLE}
)"""

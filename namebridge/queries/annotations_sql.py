"""DuckDB reference SQL for the annotation queries."""

from namebridge.queries.inputs_sql import (
    CANDIDATES_CTE,
    ENTITY_TYPE_EXPR,
    dictionary_matches_cte,
)

_ENTRIES_CTE = """
entries AS (
    SELECT *, CASE WHEN text IS NULL OR span_start IS NULL OR span_end IS NULL OR label IS NULL THEN 'incomplete'
                   WHEN span_end <= span_start THEN 'empty'
                   WHEN span_start < 0 OR span_end > length(content) THEN 'out_of_range'
                   WHEN content[span_start + 1:span_end] <> text THEN 'mismatch' ELSE 'ok' END AS status
    FROM (SELECT example_id, purpose, content, generate_subscripts(entities, 1)::INT AS entry_no,
                 unnest(entities, recursive := true) FROM annotations)
)"""

ANNOTATION_SPAN_CHECK = f"""
WITH {_ENTRIES_CTE},
nearest AS (
    SELECT example_id, entry_no, first(place ORDER BY abs(place - span_start), place)::INT AS fixed_start
    FROM (SELECT *, unnest(range(length(content))) AS place FROM entries WHERE text <> '' AND span_start IS NOT NULL)
    WHERE substr(content, place + 1, length(text)) = text GROUP BY ALL
)
SELECT example_id, entry_no, label, status, fixed_start, (fixed_start + length(text))::INT AS fixed_end
FROM entries LEFT JOIN nearest USING (example_id, entry_no)"""

ANNOTATION_LABEL_CENSUS = f"""
WITH {_ENTRIES_CTE}
SELECT purpose, label, count(*) AS spans, count(DISTINCT example_id) AS examples,
       label NOT IN ('CARDINAL', 'DATE', 'EVENT', 'FAC', 'GPE', 'LANGUAGE', 'LAW', 'LOC', 'MONEY', 'NORP', 'ORDINAL',
                     'ORG', 'PERCENT', 'PERSON', 'PRODUCT', 'QUANTITY', 'TIME', 'WORK_OF_ART') AS is_new
FROM entries WHERE label IS NOT NULL GROUP BY purpose, label"""

ANNOTATION_TOKEN_TAGS = rf"""
WITH {_ENTRIES_CTE},
units AS (
    SELECT *, (sum(length(token)) OVER (PARTITION BY example_id ORDER BY n))::INT AS span_end
    FROM (SELECT example_id, unnest(cut) AS token, generate_subscripts(cut, 1) AS n
          FROM (SELECT *, regexp_extract_all(content, '(?s)[\pL\pN]+|.') AS cut FROM annotations
          WHERE purpose = 'train'))
),
tokens AS (
    SELECT example_id, (row_number() OVER (PARTITION BY example_id ORDER BY n))::INT AS token_no,
           (span_end - length(token))::INT AS span_start, span_end, token
    FROM units WHERE NOT regexp_matches(token, '[ \t\r\n]')
),
kept AS (
    SELECT example_id, unnest(list_reduce(
        list([struct_pack(span_start, span_end, label)] ORDER BY span_start, span_end DESC, entry_no),
        lambda kept, next: if(next[1].span_start >= kept[-1].span_end, kept || next, kept)), recursive := true)
    FROM entries SEMI JOIN tokens a USING (example_id, span_start) SEMI JOIN tokens b USING (example_id, span_end)
    WHERE status = 'ok' GROUP BY example_id
)
SELECT t.example_id, token_no, t.span_start, token,
       CASE WHEN label IS NULL THEN 'O'
            WHEN t.span_start = k.span_start THEN if(t.span_end = k.span_end, 'U-', 'B-') || label
            ELSE if(t.span_end = k.span_end, 'L-', 'I-') || label END AS tag
FROM tokens t
LEFT JOIN kept k ON k.example_id = t.example_id AND k.span_start <= t.span_start AND t.span_end <= k.span_end"""

LINKER_EXAMPLES_SPLIT = """
SELECT example_id, wiki AS qid, content[e.span_start::BIGINT + 1:e.span_end] AS mention, e.span_start, e.span_end,
       e.label,
       count(*) OVER (PARTITION BY wiki) AS examples,
       if(row_number() OVER (PARTITION BY wiki ORDER BY example_id) <= examples * 9 // 10, 'train', 'test') AS split
FROM (SELECT *, entities[1] AS e FROM annotations)
WHERE purpose = 'link' AND wiki IS NOT NULL
  AND 0 <= e.span_start AND e.span_start < e.span_end AND e.span_end <= length(content)
QUALIFY examples > 2"""

LINKER_CANDIDATE_RECALL = f"""
WITH {CANDIDATES_CTE},
offers AS (SELECT entity_name AS mention, list(qid ORDER BY candidate_no) AS qids FROM options GROUP BY entity_name)
SELECT split, count(*) AS examples, count(qids) AS with_candidates, count(*) FILTER (len(qids) > 1) AS ambiguous,
       count(*) FILTER (list_contains(qids, qid)) AS gold_offered, count(*) FILTER (qids[1] = qid) AS first_right,
       gold_offered / count(*) AS recall
FROM ({LINKER_EXAMPLES_SPLIT}) LEFT JOIN offers USING (mention) GROUP BY split"""

NER_GOLD_EVAL = f"""
WITH RECURSIVE {_ENTRIES_CTE}, {CANDIDATES_CTE},
{dictionary_matches_cte("(SELECT example_id AS page_key, content AS text FROM annotations WHERE purpose = 'gold')")},
sides AS (
    SELECT DISTINCT example_id, span_start, span_end, label, true AS is_gold FROM entries
    WHERE purpose = 'gold' AND status = 'ok'
    UNION ALL
    SELECT page_key, span_start, span_end, {ENTITY_TYPE_EXPR}, false
    FROM spans JOIN options USING (entity_name) JOIN kb_entities USING (qid) WHERE candidate_no = 1
)
SELECT label, count(*) FILTER (is_gold) AS gold, count(*) FILTER (NOT is_gold) AS predicted,
       count(*) - count(DISTINCT (example_id, span_start, span_end)) AS correct,
       correct / nullif(predicted, 0) AS "precision", correct / nullif(gold, 0) AS recall,
       2 * correct / (gold + predicted) AS f1
FROM sides GROUP BY label"""

"""Explicit schemas for all inputs. Schemas are never inferred, so column types are consistent across files."""

TABLE_SCHEMAS = {
    "source_items": (
        "qid string, label string, description string, sitelinks int, "
        "aliases array<struct<lang:string,text:string>>, translations array<struct<lang:string,text:string>>"
    ),
    "source_claims": (
        "stmt_id bigint, qid string, prop string, claim_value string, truthy boolean, "
        "qualifiers array<struct<prop:string,text:string>>"
    ),
    "page_titles": "title string, redirect_to string, qid string",
    "list_rows": (
        "row_id bigint, file_name string, kind string, item string, label string, description string, "
        "received_at timestamp"
    ),
    "kb_entities": "qid string, label string, description string, instance_of string",
    "kb_aliases": "alias_id bigint, qid string, label string, sitelinks int",
    "relation_rows": (
        "qid string, item_label string, reln_id string, reln_name string, reln_type_name string, "
        "reln_type string, start_date string, end_date string"
    ),
    "doc_pages": (
        "page_id bigint, collection string, doc_id string, pg int, file_id bigint, doc_date date, body string, "
        "loaded_at timestamp"
    ),
    "mentions": (
        "page_key string, collection string, entity_name string, entity_type string, span_start int, "
        "span_end int, qid string, tagged_at timestamp"
    ),
    "annotations": (
        "example_id bigint, file_name string, purpose string, content string, wiki string, "
        "entities array<struct<text:string,span_start:int,span_end:int,label:string>>"
    ),
    "raw_files": "file_path string, folder string, file_name string, content binary, written_at timestamp",
    "word_vectors": "word string, vector array<float>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

EDGE_SCHEMA = "head string, type string, tail string"
ENTITY_FILE_SCHEMA = "qid string, label string, description string, instance_of string"
ALIAS_FILE_SCHEMA = "qid string, label string"

# Maps column names to their headers in the entity, alias and relation CSV files.
KB_FILE_HEADERS = {
    "qid": "WikidataID",
    "label": "itemLabel",
    "description": "en_description",
    "instance_of": "instanceof",
    "sitelinks": "sitelinks",
}
RELATION_FILE_HEADERS = {
    "qid": "WikidataID",
    "item_label": "itemLabel",
    "reln_id": "relnID",
    "reln_name": "relnname",
    "reln_type_name": "relntypename",
    "reln_type": "relntype",
    "start_date": "startdate",
    "end_date": "enddate",
}

VECTOR_DIM = 300

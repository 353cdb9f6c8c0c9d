"""JSON readers that accept a file only if all of it matches the declared schema.

``from_json`` is permissive: it ignores trailing content, accepts an object as a single-element array and coerces
numbers to strings. To validate strictly, each file is wrapped in an envelope that must parse to the end, and its
scalars are read as variants and then type-checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    forall,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    octet_length,
    pmod,
    posexplode,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
)

from namebridge.operators.skew import repartition_if_small, repartition_by_key
from namebridge.scratch import checkpointed, measured
from namebridge.sources import folders
from namebridge.sources.raw_files import (
    ParseResult,
    file_metadata_columns,
    read_files_in_order,
    reading_order_key,
)

ENTITY_URL_PREFIX = "http://kb.example.org/entity/"
# Target size of an annotation file, kept small because annotators open the files by hand.
ANNOTATION_FILE_BYTES = 1 << 20

_MENTION_FIELDS = {
    "entity_name": "string",
    "span_start": "int",
    "span_end": "int",
    "entity_type": "string",
    "wikipedia": "string",
}
_ENTITY_FIELD_TYPES = {
    "text": "string",
    "span_start": "int",
    "span_end": "int",
    "label": "string",
}
# Maps each output column to its SPARQL variable in a saved lookup.
_SPARQL_VARIABLES = {
    "qid": "item",
    "label": "itemLabel",
    "description": "itemDescription",
    "sitelinks": "sitelinks",
}

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_mention_json(files: DataFrame) -> ParseResult:
    """Parse per-page mention files into one row per mention, keeping the file metadata columns."""

    def is_valid_mention(item: Column) -> Column:
        return reduce(
            and_,
            [
                _is_null_or_type(item[name], dtype)
                for name, dtype in _MENTION_FIELDS.items()
            ],
            item.isNotNull(),
        )

    def cast_mention(item: Column) -> Column:
        return struct(
            *[
                item[name].try_cast(dtype).alias(name)
                for name, dtype in _MENTION_FIELDS.items()
            ]
        )

    schema = f"array<struct<{','.join(f'{name}:variant' for name in _MENTION_FIELDS)}>>"
    valid, rejected = _parse_json_files(
        files,
        schema,
        lambda items: _cast_if_all_valid(items, is_valid_mention, cast_mention),
    )
    return ParseResult(
        valid.select(*file_metadata_columns(files), inline("items")), rejected
    )


def parse_annotation_json(
    files: DataFrame, extra_fields: Mapping[str, str] | None = None
) -> ParseResult:
    """Parse annotation files into one row per example, numbered within its file, with typed ``entities``.

    ``extra_fields`` maps additional example fields to their types, either ``string`` or ``int``.
    """
    scalar_types = {"content": "string", "wiki": "string", **(extra_fields or {})}

    def is_valid_entity(entity: Column) -> Column:
        return reduce(
            and_,
            [
                _is_null_or_type(get(entity, i), dtype)
                for i, dtype in enumerate(_ENTITY_FIELD_TYPES.values())
            ],
        )

    def cast_entity(entity: Column) -> Column:
        fields = enumerate(_ENTITY_FIELD_TYPES.items())
        return struct(
            *[get(entity, i).try_cast(dtype).alias(name) for i, (name, dtype) in fields]
        )

    def is_valid_example(item: Column) -> Column:
        entities_valid = item["entities"].isNull() | forall(
            item["entities"], is_valid_entity
        )
        scalar_checks = [
            _is_null_or_type(item[name], dtype) for name, dtype in scalar_types.items()
        ]
        return reduce(and_, scalar_checks, item.isNotNull()) & entities_valid

    def cast_example(item: Column) -> Column:
        fields = [
            item[name].try_cast(dtype).alias(name)
            for name, dtype in scalar_types.items()
        ]
        return struct(
            *fields, transform(item["entities"], cast_entity).alias("entities")
        )

    schema = f"array<struct<{','.join(f'{name}:variant' for name in scalar_types)},entities:array<array<variant>>>>"
    valid, rejected = _parse_json_files(
        files,
        schema,
        lambda items: _cast_if_all_valid(items, is_valid_example, cast_example),
    )
    metadata_columns = file_metadata_columns(files)
    examples = valid.select(
        *metadata_columns, posexplode("items").alias("at", "example")
    )
    return ParseResult(
        examples.select(
            *metadata_columns, (col("at") + 1).alias("example_no"), "example.*"
        ),
        rejected,
    )


def read_annotation_files(
    spark: SparkSession, paths: Sequence[str], purpose: str
) -> ParseResult:
    """Read annotation files into an ``annotations`` table whose ``example_id`` follows reading order."""
    examples, rejected = parse_annotation_json(read_files_in_order(spark, paths))
    example_id = reading_order_key("file_no", "example_no").alias("example_id")
    columns = [
        example_id,
        "file_name",
        lit(purpose).alias("purpose"),
        "content",
        "wiki",
        "entities",
    ]
    return ParseResult(examples.select(*columns), rejected)


def write_annotation_files(
    examples: DataFrame, folder: str, target_file_bytes: int = ANNOTATION_FILE_BYTES
) -> dict[str, int]:
    """Write distinct examples in the ``read_annotation_files`` format and return the example and file counts.

    Each column becomes a field, and each element of ``entities`` a list of text, start, end and label. Examples are
    hash-partitioned, so every file is an unbiased sample for one annotator. The folder is published atomically and
    must not already exist, since existing files may contain manual corrections.
    """
    spark = examples.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists; annotation files are written to a new folder"
        )
    entity_arrays = transform(
        "entities",
        lambda entity: array(
            [entity[name].cast("variant") for name in _ENTITY_FIELD_TYPES]
        ),
    )
    json_df = examples.withColumn("entities", entity_arrays).select(
        to_json(struct("*")).alias("example")
    )
    records, metrics = measured(
        json_df, bytes=zeroifnull(F.sum(octet_length("example")))
    )
    file_no = pmod(
        xxhash64("example"),
        lit(max(math.ceil(metrics["bytes"] / target_file_bytes), 1)),
    )
    json_array = concat(
        lit("[\n"), array_join(sort_array(collect_list("example")), ",\n"), lit("\n]")
    )
    contents = (
        repartition_by_key(records.withColumn("file_no", file_no), "file_no")
        .groupBy("file_no")
        .agg(json_array)
    )
    with folders.staging(spark, folders.parent(spark, folder)) as staging_dir:
        contents.write.partitionBy("file_no").text(f"{staging_dir}/parts")
        partitions = [
            name
            for name in folders.list_names(spark, f"{staging_dir}/parts")
            if name.startswith("file_no=")
        ]
        for number, partition in enumerate(partitions, 1):
            name = folders.list_names(spark, f"{staging_dir}/parts/{partition}")[-1]
            folders.publish(
                spark,
                f"{staging_dir}/parts/{partition}/{name}",
                f"{staging_dir}/named/examples-{number:06d}.json",
            )
        folders.create_marker(spark, f"{staging_dir}/named/_SUCCESS")
        folders.publish(spark, f"{staging_dir}/named", folder)
    return {"examples": metrics["rows"], "files": len(partitions)}


def parse_lookup_json(
    files: DataFrame, url_prefix: str = ENTITY_URL_PREFIX
) -> ParseResult:
    """Parse saved SPARQL responses into one row of strings per binding, stripping ``url_prefix`` from the ids."""

    def extract_bindings(response: Column) -> Column:
        return _cast_if_all_valid(
            response["results"]["bindings"],
            lambda item: item.isNotNull(),
            lambda item: item,
        )

    def extract_value(variable: str) -> Column:
        term = col("binding")[variable]
        value = when(
            term["type"].isin("uri", "literal"), replace(term["value"], lit(url_prefix))
        )
        return coalesce(value, lit(""))

    binding_fields = ",".join(
        f"{variable}:struct<type:string,value:string>"
        for variable in _SPARQL_VARIABLES.values()
    )
    valid, rejected = _parse_json_files(
        files,
        f"struct<results:struct<bindings:array<struct<{binding_fields}>>>>",
        extract_bindings,
    )
    rows = valid.select("file_name", posexplode("items").alias("at", "binding")).select(
        "file_name",
        (col("at") + 1).alias("binding_no"),
        *[
            extract_value(variable).alias(column)
            for column, variable in _SPARQL_VARIABLES.items()
        ],
    )
    return ParseResult(rows, rejected)


def _parse_json_files(
    files: DataFrame, schema: str, extract_items: Callable[[Column], Column]
) -> ParseResult:
    """Return valid files with their ``items``, and rejected file names. A null from ``extract_items`` rejects a file."""

    def unwrap(envelope: Column) -> Column:
        is_well_formed = (
            envelope["closed"]
            & envelope["corrupt"].isNull()
            & (size(envelope["values"]) == 1)
        )
        return when(is_well_formed, extract_items(get(envelope["values"], 0)))

    text = try_validate_utf8(col("content").cast("string"))
    wrapped = concat(lit('{"values":['), text, lit('],"closed":true}'))
    envelope = from_json(
        wrapped,
        f"values array<{schema}>, closed boolean, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the envelope to a lambda variable so each file is parsed once, however often the checks reference it.
    items = get(transform(array(envelope), unwrap), 0)
    parsed = checkpointed(
        repartition_if_small(files).select(
            *file_metadata_columns(files), items.alias("items")
        )
    )
    is_valid = col("items").isNotNull()
    return ParseResult(
        parsed.filter(is_valid), parsed.filter(~is_valid).select("file_name")
    )


def _cast_if_all_valid(
    items: Column,
    is_valid: Callable[[Column], Column],
    cast_item: Callable[[Column], Column],
) -> Column:
    return when(forall(items, is_valid), transform(items, cast_item))


def _is_null_or_type(value: Column, dtype: str) -> Column:
    """Check whether a variant is missing, null or of type ``dtype`` (``string`` or ``int``)."""
    actual_type = schema_of_variant(value)
    type_matches = (
        actual_type == "STRING"
        if dtype == "string"
        else (actual_type == "BIGINT") & value.try_cast("int").isNotNull()
    )
    return value.isNull() | is_variant_null(value) | type_matches

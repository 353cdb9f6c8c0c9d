"""Mention types and their mapping to knowledge-base classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Numeric, date and address types are recognized, but do not refer to an entity and are never published.
UNPUBLISHED_TYPES = (
    "ADDRESS",
    "CARDINAL",
    "DATE",
    "MONEY",
    "ORDINAL",
    "PERCENT",
    "QUANTITY",
    "TIME",
)

# Label set of a general-purpose English NER model before fine-tuning.
BASE_LABELS = (
    "CARDINAL",
    "DATE",
    "EVENT",
    "FAC",
    "GPE",
    "LANGUAGE",
    "LAW",
    "LOC",
    "MONEY",
    "NORP",
    "ORDINAL",
    "ORG",
    "PERCENT",
    "PERSON",
    "PRODUCT",
    "QUANTITY",
    "TIME",
    "WORK_OF_ART",
)

# Stored entity class labels that map to each mention type.
CLASS_LABELS_BY_TYPE = {
    "PERSON": ("human",),
    "ORG": ("agency", "company", "party"),
    "GPE": ("country", "province", "county", "town"),
    "LOC": ("river",),
    "TITLE": ("office",),
    "MED": ("disease",),
    "DATE": ("holiday",),
}

# Mention type by superclass in the source's class hierarchy, in order of precedence.
TYPE_BY_UPPER_CLASS = {
    "Q5": "PERSON",
    "Q11": "GPE",
    "Q6": "ORG",
    "Q3": "LOC",
    "Q21": "TITLE",
    "Q22": "MED",
}

PERSON = "PERSON"
OTHER_TYPE = "MISC"


def is_published_type(type_col: str = "entity_type") -> Column:
    """Check whether mentions of this type are included in outputs and reports."""
    return ~col(type_col).isin(*UNPUBLISHED_TYPES)


def class_to_entity_type(class_col: str = "instance_of") -> Column:
    """Map a stored class label to its mention type, defaulting to ``OTHER_TYPE``."""
    cases = [
        when(col(class_col).isin(*labels), entity_type)
        for entity_type, labels in CLASS_LABELS_BY_TYPE.items()
    ]
    return coalesce(*cases, lit(OTHER_TYPE))

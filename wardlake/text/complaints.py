"""Keyword- and lexicon-based classification of free-text complaints.

A lexicon has one row per lower-case ``term``, with its ``term_kind`` and ``category``. It is
joined to the tokens without a hint, so Spark broadcasts it only when it is small enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    lit,
    min_by,
    posexplode_outer,
    sha2,
    when,
)

from wardlake.feeds import ENCOUNTER_KEY
from wardlake.functions.text import words
from wardlake.operators.merge import insert_new
from wardlake.sources.tables import AppendTable

TEXT_COLUMN = "chief_complaint_clean"

# Substrings that assign a complaint to a group; the first matching group takes precedence.
KEYWORD_GROUPS = {
    "Cardiac-related keyword": ("chest", "palpitation"),
    "Respiratory keyword": ("cough", "breath"),
    "Digestive keyword": ("abdominal", "vomit", "nausea"),
    "Neurological keyword": ("headache", "dizz"),
    "Injury keyword": ("injury", "laceration", "fall"),
}
DEFAULT_KEYWORD_GROUP = "Other keyword"

# Clinical categories in tie-breaking order.
CATEGORIES = ("trauma", "cardiac", "respiratory", "neurological", "gastrointestinal")
DEFAULT_CATEGORY = "general"

TERM_KINDS = ("body_part", "symptom", "severity_hint")


def keyword_group(
    text: Column,
    groups: Mapping[str, Sequence[str]] = KEYWORD_GROUPS,
    default: str = DEFAULT_KEYWORD_GROUP,
) -> Column:
    """Return the first group with a keyword in ``text``, ignoring word boundaries."""
    matches = [
        when(reduce(or_, map(text.contains, keywords)), group)
        for group, keywords in groups.items()
    ]
    return coalesce(*matches, lit(default))


def keyword_counts(complaints: DataFrame) -> DataFrame:
    """Count complaints per keyword group."""
    groups = complaints.groupBy(keyword_group(col(TEXT_COLUMN)).alias("keyword_group"))
    return groups.agg(count("*").alias("complaint_records"))


def categorize(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Assign each distinct text the ``clinical_category`` with the most lexicon matches.

    Exploded tokens are keyed by a hash of the text rather than the text itself, so the data
    size stays linear in the length of a note.
    """
    hashed = texts.withColumn("_digest", sha2(TEXT_COLUMN, 256))
    match_counts = array(*(count_if(col("category") == name) for name in CATEGORIES))
    top_position = array_position(match_counts, array_max(match_counts)).cast("int")
    top_categories = (
        hashed.select("_digest", explode(words(TEXT_COLUMN)).alias("term"))
        .join(lexicon.filter(col("category").isin(*CATEGORIES)), "term")
        .groupBy("_digest")
        .agg(element_at(lit(list(CATEGORIES)), top_position).alias("clinical_category"))
    )
    categorized = hashed.join(top_categories, "_digest", "left").drop("_digest")
    return categorized.fillna(DEFAULT_CATEGORY, ["clinical_category"])


def update_categories(
    table: AppendTable, complaints: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Categorize and insert the texts not yet in ``table``, then return the table.

    A stored text keeps its category even if the lexicon changes.
    """
    texts = complaints.select(TEXT_COLUMN).distinct()
    if table.exists():
        texts = texts.join(table.read(), TEXT_COLUMN, "left_anti")
    insert_new(table, categorize(texts, lexicon), [TEXT_COLUMN])
    return table.read()


def category_counts(complaints: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count complaints and distinct texts per category, categorizing each text only once."""
    texts = categorize(complaints.groupBy(TEXT_COLUMN).count(), lexicon)
    return texts.groupBy("clinical_category").agg(
        F.sum("count").alias("complaints"), count("*").alias("distinct_texts")
    )


def extract_terms(complaints: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Extract each complaint's first body part, symptom and severity hint, ignoring negation."""
    id_columns = ["event_id", *ENCOUNTER_KEY]

    def get_first_term(kind: str) -> Column:
        return min_by("term", when(col("term_kind") == kind, col("position"))).alias(
            kind
        )

    return (
        complaints.select(
            *id_columns, posexplode_outer(words(TEXT_COLUMN)).alias("position", "term")
        )
        .join(lexicon.select("term", "term_kind"), "term", "left")
        .groupBy(id_columns)
        .agg(*map(get_first_term, TERM_KINDS))
    )

"""Fixed schemas of the article store and the raw dump.

The article store has thirteen columns. Author entries are structs ordered ``(id, org, name)``;
code always addresses their fields by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("org", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_citation", T.IntegerType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("page_start", T.StringType()),
        T.StructField("page_end", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("references", T.ArrayType(T.LongType())),
        T.StructField("authors", T.ArrayType(AUTHOR_TYPE)),
    ]
)

ARTICLE_COLUMNS = [f.name for f in ARTICLE_SCHEMA.fields]

# Integer fields of a record; the lenient parser coerces these.
INTEGER_FIELDS = ("id", "year", "n_citation")

# Narrow read schemas: each query declares only what it needs, down to nested fields.
ID_ONLY_SCHEMA = T.StructType([T.StructField("id", T.LongType())])
AUTHOR_IDS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField(
            "authors", T.ArrayType(T.StructType([T.StructField("id", T.LongType())]))
        ),
    ]
)

# One raw line of a dump file, as delivered.
DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

CARD_RESPONSE_SCHEMA = T.StructType(
    [T.StructField("author_id", T.LongType()), T.StructField("response", T.StringType())]
)

#: What preprints and articles have in common.
PREPRINT_SCHEMA = T.StructType([ARTICLE_SCHEMA[c] for c in ("id", "title", "year", "references", "authors")])

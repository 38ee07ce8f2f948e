"""Author cards: small JSON objects that describe one author for export.

Keys are ``name, org, numArticles`` (and ``id`` when counts are known), all values strings.
Name and organisation are scrubbed first; a missing one is rendered as the text ``"null"``.
``to_json`` escapes control characters, so every card is valid JSON on one line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bibliolake.functions.text import clean_author_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shown(c: Column) -> Column:
    return F.coalesce(clean_author_text(c), F.lit("null"))


def author_card(name, org) -> Column:
    """``{"name":..,"org":..,"numArticles":"1"}`` for one author mention."""
    return F.to_json(
        F.struct(
            _shown(_col(name)).alias("name"),
            _shown(_col(org)).alias("org"),
            F.lit("1").alias("numArticles"),
        )
    )


def author_card_with_count(author_id, name, org, n_articles) -> Column:
    """``{"name":..,"org":..,"numArticles":..,"id":..}`` with every value a string."""
    return F.to_json(
        F.struct(
            _shown(_col(name)).alias("name"),
            _shown(_col(org)).alias("org"),
            _col(n_articles).cast("string").alias("numArticles"),
            _col(author_id).cast("string").alias("id"),
        )
    )

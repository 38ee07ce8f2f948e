"""bibliolake: Spark jobs for a store of scholarly articles with nested author lists.

The package repairs raw JSON-array dumps into typed article tables (in one batch or as a
stream), reshapes nested author lists into edge and author tables, cleans and exports author
cards, and answers questions about articles and authors through the DataFrame API and SQL.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``) function built from
Spark's own expressions, so Catalyst prunes, pushes down and plans the work.
"""

from bibliolake.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA, AUTHOR_TYPE

__all__ = ["ARTICLE_COLUMNS", "ARTICLE_SCHEMA", "AUTHOR_TYPE"]

"""Ranked metro names from stored copies of a web page listing metropolitan areas.

The list is the first ``<table>`` whose class attribute contains the word
``wikitable``.  Its first row is a header; each later row whose first cell is
a number and whose second cell contains a comma gives a rank and a metro name
(the text before the first comma).  Everything is done with built-in regular
expression functions, one stored page per row, so pages are processed in
parallel and never collected.

Regular expressions suit the flat tables these pages hold.  A table nested
inside a cell would end the match at the inner ``</table>``; such pages need a
real HTML parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The first table whose class list has the word "wikitable"; group 1 is its body.
WIKITABLE = (
    r"(?is)<table\b[^>]*?\bclass\s*=\s*(?:\"(?:[^\"]*\s)?wikitable(?:\s[^\"]*)?\""
    r"|'(?:[^']*\s)?wikitable(?:\s[^']*)?')[^>]*>(.*?)</table\s*>"
)
TABLE_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
DATA_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
TAG = r"(?s)<[^>]*>"
EDGE_SPACE = r"^[\s\x{A0}]+|[\s\x{A0}]+$"


def _cell_text(c: F.Column) -> F.Column:
    return F.regexp_replace(F.regexp_replace(c, TAG, ""), EDGE_SPACE, "")


def metro_names(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """(page_id, rank, metro): one row per ranked table row of each page."""
    table = pages.select(
        F.col(id_col).alias("page_id"),
        F.regexp_extract(F.col(html_col), WIKITABLE, 1).alias("_table"),
        F.col(html_col).rlike(WIKITABLE).alias("_has_table"),
    ).where(F.col("_has_table"))
    rows = table.select(
        "page_id", F.posexplode(F.regexp_extract_all("_table", F.lit(TABLE_ROW), 1)).alias("_i", "_row")
    ).where(F.col("_i") > 0)
    cells = rows.select(
        "page_id",
        F.transform(F.regexp_extract_all("_row", F.lit(DATA_CELL), 1), _cell_text).alias("_cells"),
    )
    first = F.get(F.col("_cells"), 0)
    second = F.get(F.col("_cells"), 1)
    kept = cells.where(first.rlike(r"^[0-9]+$") & second.contains(","))
    return kept.select(
        "page_id",
        first.try_cast("int").alias("rank"),
        F.regexp_replace(F.substring_index(second, ",", 1), EDGE_SPACE, "").alias("metro"),
    )


# Reference SQL (DuckDB dialect) for the metro name list, over the raw tables as views.
EXTRACT_METRO_NAMES_SQL = r"""
WITH t AS (
  SELECT page_id,
         regexp_extract(html, '(?is)<table\b[^>]*?\bclass\s*=\s*(?:"(?:[^"]*\s)?wikitable(?:\s[^"]*)?"|''(?:[^'']*\s)?wikitable(?:\s[^'']*)?'')[^>]*>(.*?)</table\s*>', 1) AS body
  FROM metro_pages
  WHERE regexp_matches(html, '(?is)<table\b[^>]*?\bclass\s*=\s*(?:"(?:[^"]*\s)?wikitable(?:\s[^"]*)?"|''(?:[^'']*\s)?wikitable(?:\s[^'']*)?'')[^>]*>(.*?)</table\s*>')),
r AS (
  SELECT page_id, unnest(regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) AS row_html,
         generate_subscripts(regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), 1) AS i
  FROM t),
c AS (
  SELECT page_id,
         list_transform(regexp_extract_all(row_html, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1),
                        lambda x: regexp_replace(regexp_replace(x, '(?s)<[^>]*>', '', 'g'),
                                                 '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS cells
  FROM r WHERE i > 1)
SELECT page_id, CAST(cells[1] AS INTEGER) AS rank,
       regexp_replace(split_part(cells[2], ',', 1), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g') AS metro
FROM c
WHERE regexp_full_match(cells[1], '[0-9]+') AND contains(cells[2], ',')"""

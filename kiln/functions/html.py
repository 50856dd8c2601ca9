"""Visible text of HTML pages.

Markup is removed with JVM regular expressions, in this order: comments,
script and style elements with their content, then every other tag (a '<'
followed by a letter, '/' or '!', up to the next '>'). Character references
are then decoded once by the standard library's HTML5 decoder in an
Arrow-batched UDF, the only step native expressions cannot do (numeric
references need a computed replacement). Null html gives null text.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMENT = r"(?s)<!--.*?-->"
SCRIPT_OR_STYLE = r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>"
TAG = r"<[A-Za-z/!][^>]*>"


@F.pandas_udf(T.StringType())
def unescape_references(text: pd.Series) -> pd.Series:
    """Decodes named and numeric character references once."""
    return text.map(lambda t: _html.unescape(t) if isinstance(t, str) and "&" in t else t)


def strip_markup(html: str | Column, separator: str = "") -> Column:
    """HTML with comments, script and style elements and tags replaced by ``separator``."""
    h = F.col(html) if isinstance(html, str) else html
    for pattern in (COMMENT, SCRIPT_OR_STYLE, TAG):
        h = F.regexp_replace(h, pattern, separator)
    return h


def html_to_text(html: str | Column, separator: str = "") -> Column:
    """Visible text: markup replaced by ``separator`` (one per removed item), references decoded."""
    return unescape_references(strip_markup(html, separator))


def register_html_functions(spark: SparkSession, name: str = "html_to_text") -> str:
    """Makes ``name(html)`` callable from SQL; returns the function name.

    The markup removal is a SQL function body, so it stays in the JVM; only
    the character-reference decoding calls the registered Arrow UDF.
    """
    spark.udf.register("html_unescape_references", unescape_references)
    body = "html"
    for pattern in (COMMENT, SCRIPT_OR_STYLE, TAG):
        body = f"regexp_replace({body}, r'{pattern}', '')"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(html STRING) RETURNS STRING "
        f"RETURN html_unescape_references({body})"
    )
    return name

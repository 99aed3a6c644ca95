"""Extract and parse JSON embedded in an HTML script element."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    try_parse_json,
    try_variant_get,
    when,
)

# Every repeated group is possessive, so matching keeps no backtracking state on long pages.
_ATTRIBUTE = r"""[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*"|'[^']*'|[^\s>]*))?+"""
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+[\s/]*+(?:>|\z)"
_ID = r"[\s/]*+(?i:id)(?=[\s/>=])"
_COMMENT = r"<!(?=--)(?:[^-]+|-(?!->))*+(?:-->|\z)"
_END_SENTINEL = "end of the embedded document"


def _element_text_pattern(element: str) -> str:
    return rf"(?:[^<]+|<(?!/(?i:{element})[\s/>]))*+"


def extract_script_text(html: Column, element_id: str) -> Column:
    """Return the text of the first script element with this id, or an empty string if not found.

    The page is scanned tag by tag from the start to skip false matches inside comments, attribute
    values, style sheets and other scripts.
    """
    escaped_id = re.escape(element_id)
    target_tag = (
        rf"<(?i:script)(?=[\s/])(?:(?!{_ID}){_ATTRIBUTE})*+"
        rf"""{_ID}\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>])){_REST_OF_TAG}"""
    )
    raw_text_elements = "|".join(
        rf"<(?i:{element})(?=[\s/>]){_REST_OF_TAG}{_element_text_pattern(element)}"
        for element in ("script", "style")
    )
    skip_pattern = rf"[^<]+|{_COMMENT}|(?!{target_tag})(?:{raw_text_elements}|<[a-zA-Z][^\s/>]*+{_REST_OF_TAG}|<)"
    return regexp_extract(
        html,
        rf"\A(?:{skip_pattern})*+{target_tag}({_element_text_pattern('script')})",
        1,
    )


def parse_document(text: Column) -> Column:
    """Parse JSON text for ``is_valid_document`` and ``document_field``.

    Spark's parser ignores anything after the first value. Wrapping the text in an array that ends
    with a sentinel makes trailing content detectable.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_valid_document(document: Column) -> Column:
    """Check whether the parsed text was exactly one JSON value."""
    return try_variant_get(document, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def document_field(document: Column, path: str, data_type: str) -> Column:
    """Extract the value at a dotted path as ``data_type``. Only parts that fail to cast become null."""
    return when(
        is_valid_document(document),
        try_variant_get(document, f"$[0].{path}", data_type),
    )

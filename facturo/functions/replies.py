"""Reading ERP replies: JSON replies with built-in expressions, SOAP replies with a
small vectorized XML helper.

A SOAP reply must be well-formed XML before its ``return_value`` counts; the
built-in XPath functions fail the whole job on a malformed document, so the
check runs in an Arrow-batched pandas function over the (few) distinct batch
replies instead.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StringType


# Ship this module's helpers with the tasks that use them, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _local_name(tag: str) -> str:
    if "}" in tag:
        tag = tag.rsplit("}", 1)[1]
    if ":" in tag:
        tag = tag.rsplit(":", 1)[1]
    return tag


_PREFIXED_TAG = re.compile(r"<(/?)[A-Za-z_][\w.-]*:")
_PREFIX_DECLARATION = re.compile(r"\sxmlns:[A-Za-z_][\w.-]*=(\"[^\"]*\"|'[^']*')")


def parse_xml(document: str | None):
    """The document's root element, reading prefixed names by their local part; None when not well-formed.

    A prefix that was never declared does not make a reply unreadable: on such a
    failure the prefixes are dropped and the document is parsed again.
    """
    if document is None:
        return None
    try:
        return ET.fromstring(document)
    except ET.ParseError as exc:
        if "unbound prefix" not in str(exc):
            return None
    try:
        return ET.fromstring(_PREFIX_DECLARATION.sub("", _PREFIXED_TAG.sub(r"<\1", document)))
    except ET.ParseError:
        return None


def element_text(document: str | None, name: str) -> str | None:
    """Text of the first element called ``name`` (any namespace), entities decoded.

    None when the document is missing, not well-formed, or has no such element.
    """
    root = parse_xml(document)
    if root is None:
        return None
    for node in root.iter():
        if isinstance(node.tag, str) and _local_name(node.tag) == name:
            return "".join(node.itertext())
    return None


@pandas_udf(StringType())
def _return_value(documents: pd.Series) -> pd.Series:
    return documents.map(lambda d: element_text(d, "return_value"))


def is_well_formed(document: str | None) -> bool:
    return parse_xml(document) is not None


@pandas_udf(BooleanType())
def _well_formed(documents: pd.Series) -> pd.Series:
    return documents.map(is_well_formed).astype(bool)


def xml_well_formed(reply: Column) -> Column:
    """The reply is a well-formed XML document."""
    return _well_formed(reply)


def soap_return_value(reply: Column) -> Column:
    """The ``return_value`` text of a SOAP reply, or null when the reply is unusable."""
    return _return_value(reply)


def json_object_without_error(reply: Column) -> Column:
    """The reply parses as a JSON object and has no top-level 'error' key."""
    keys = F.json_object_keys(reply)
    return F.coalesce(keys.isNotNull() & ~F.array_contains(keys, "error"), F.lit(False))


def json_string_field(reply: Column, field: str) -> Column:
    """The top-level ``field`` of a JSON reply when it is a JSON string; null otherwise (numbers included)."""
    value = F.try_variant_get(F.try_parse_json(reply), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_error_code(reply: Column) -> Column:
    return F.get_json_object(reply, "$.error.code")

"""Decoding downloaded files into page texts and an editable-field count.

The stored file format is UTF-8 text: a first line ``FORMDOC1``, a second line
``fields=N`` and then the pages separated by form feeds. ``decode_formdoc``
expresses that as column functions, so decoding never leaves the JVM and a
bad file simply yields NULLs.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from formhound.config import FORMDOC_FIELDS_PREFIX, FORMDOC_MAGIC, PAGE_SEPARATOR

_HEADER = "^" + FORMDOC_MAGIC + r"\n" + FORMDOC_FIELDS_PREFIX + r"([0-9]+)(\n|\z)"


def decode_formdoc(content: Column) -> Column:
    """struct(page_texts array<string>, n_fields int, has_fields boolean); all NULL when the file does not decode.

    Only the header decides whether a file decodes. A count of fields too large for an int leaves ``n_fields`` NULL.
    """
    text = content.cast("string")
    ok = content.isNotNull() & F.is_valid_utf8(text) & text.rlike(_HEADER)
    digits = F.regexp_extract(text, _HEADER, 1)
    n_fields = F.regexp_replace(digits, "^0+(?=[0-9])", "").try_cast("int")
    start = F.length(F.regexp_extract(text, _HEADER, 0)) + 1
    pages = F.split(F.substring(text, start, F.length(text)), re.escape(PAGE_SEPARATOR), -1)
    return F.struct(F.when(ok, pages).alias("page_texts"), F.when(ok, n_fields).alias("n_fields"),
                    F.when(ok, digits.rlike("[1-9]")).alias("has_fields"))

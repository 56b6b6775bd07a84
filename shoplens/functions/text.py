"""Readable search terms.

Search terms arrive as typed into the URL: ``+`` for spaces, percent
escapes (UTF-8), raw text, mixed case, decomposed Unicode and stray
spaces.  ``readable_term`` maps all spellings of a term to one form:
``+`` becomes a space, percent escapes are decoded as UTF-8 (an escape that
is not two hex digits or not part of valid UTF-8 stays as written), then NFC, lower case, and runs of white space collapsed to one space and
trimmed.

Spark has no Unicode normalisation function, so this runs as a vectorised
pandas UDF.  Callers apply it to distinct terms after a first aggregation,
not to every page view.
"""

from __future__ import annotations

import codecs
import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


ESCAPES = re.compile("(?:%[0-9A-Fa-f]{2})+")


def _as_escapes(error: UnicodeDecodeError) -> tuple[str, int]:
    return "".join(f"%{byte:02X}" for byte in error.object[error.start:error.end]), error.end


def _decoded(escapes: re.Match[str]) -> str:
    codecs.register_error("shoplens-escapes", _as_escapes)
    return bytes.fromhex(escapes[0].replace("%", "")).decode("utf-8", "shoplens-escapes")


def readable(term: str | None) -> str | None:
    if term is None:
        return None
    text = ESCAPES.sub(_decoded, term.replace("+", " "))
    text = unicodedata.normalize("NFC", text).lower()
    return " ".join(text.split())


@F.pandas_udf(T.StringType())
def readable_term(terms: pd.Series) -> pd.Series:
    return terms.map(readable)

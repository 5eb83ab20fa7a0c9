"""Endpoint templates: collapse request URLs into routes such as ``GET/1.1/person/{id}``.

Rule, applied to the raw URL text:

1. Remove every trailing ``/``.  If no ``/`` is left (null, ``""``, ``/``,
   ``abc``) there is no template and the result is null.
2. Drop everything before the first ``/`` (so ``a/b/1`` becomes ``b/1``).
3. Split the rest on ``/``, keeping empty segments.  Keep the first segment
   as it is (it is usually a version such as ``1.1``); replace every later
   segment that contains an ASCII digit with ``{id}``.
4. Prefix the method with no separator; a null method is written ``null``.

Case, spaces, query strings and percent-encoding get no special treatment:
``/a/b?x=1`` gives ``GET/a/{id}`` because ``b?x=1`` contains a digit.

The whole rule is three regular-expression calls evaluated in the JVM, so it
stays inside whole-stage code generation and costs no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PLACEHOLDER = "{id}"

# A segment that follows a "/" and contains an ASCII digit.  Applied to the
# text after the first "/", it never touches the first segment, which has no
# "/" before it.
_LATER_SEGMENT_WITH_DIGIT = r"(?<=/)[^/]*[0-9][^/]*"


def template_endpoint(method: Column | str, url: Column | str) -> Column:
    """Column expression for the endpoint template of ``(method, url)``."""
    method = F.col(method) if isinstance(method, str) else method
    url = F.col(url) if isinstance(url, str) else url
    trimmed = F.regexp_replace(url, r"/+\z", "")
    after_first_slash = F.regexp_extract(trimmed, r"(?s)\A[^/]*/(.*)\z", 1)
    route = F.regexp_replace(after_first_slash, _LATER_SEGMENT_WITH_DIGIT, ID_PLACEHOLDER)
    return F.when(F.instr(trimmed, "/") > 0,
                  F.concat(F.coalesce(method, F.lit("null")), F.lit("/"), route))

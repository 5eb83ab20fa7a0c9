"""Parsers: bus messages and access-log lines to typed request rows, with rejects kept apart.

Three feeds, three parsers:

- ``parse_platform_logs``: one JSON object per platform-log message.
- ``parse_access_logs``: a dated text prefix, then a JSON object (the legacy
  stream format); the day is the line's first 10 characters.
- ``extract_requests``: regular expressions over the access-log text, which
  need not be valid JSON; the path is cut at the first character outside
  letters, digits, ``.`` and ``/``.

Each parser has an ``assess_*`` form that keeps every input row and adds a
``reject_reason`` column (null when accepted), so that accepted and rejected
rows come from one evaluation and always add up to the input.  All parsing is
``from_json`` and ``regexp_extract`` in the JVM; nothing calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import epoch_ms_to_ts
from ..functions.endpoints import template_endpoint
from ..functions.jsonnum import integer_or_digits_text, kind_and_text, lenient_integer_text

PLATFORM_TOPIC = "svc-platform-log"
ACCESS_TOPIC = "svc-access-log"
MESSAGE_KEY = ("msg_partition", "msg_offset")
LINE_KEY = ("file_name", "line_no")

_CORRUPT = "_corrupt_record"

# Platform-log JSON fields and the column each becomes.  Numbers that arrive in
# several shapes are VARIANT so their JSON type can be checked.
PLATFORM_FIELDS = {
    "tenantId": ("tenant_id", T.StringType()),
    "operatorId": ("operator_id", T.StringType()),
    "ip": ("ip", T.StringType()),
    "url": ("url", T.StringType()),
    "createTime": ("event_ts", T.VariantType()),
    "logSource": ("log_source", T.StringType()),
    "modular": ("module", T.StringType()),
    "moduleFunction": ("module_function", T.StringType()),
    "operateType": ("operate_type", T.StringType()),
    "referer": ("referer", T.StringType()),
    "success": ("success", T.VariantType()),
    "failureDesc": ("failure_desc", T.StringType()),
    "queryString": ("query_string", T.StringType()),
    "responseTimeLength": ("duration", T.VariantType()),
    "requestMethod": ("method", T.StringType()),
}
PLATFORM_COLUMNS = [c for c, _ in PLATFORM_FIELDS.values()]

# Access-log JSON fields (legacy stream format).
ACCESS_FIELDS = {
    "allowed": T.StringType(),
    "date": T.StringType(),
    "method": T.StringType(),
    "reqUrl": T.StringType(),
    "requestTime": T.VariantType(),
    "responseTime": T.VariantType(),
    "srcIP": T.StringType(),
    "srcPort": T.VariantType(),
    "useTime": T.VariantType(),
}


def _schema(fields: dict, names: Sequence[str]) -> T.StructType:
    out = []
    for n in names:
        f = fields[n]
        out.append(T.StructField(n, f[1] if isinstance(f, tuple) else f, True))
    out.append(T.StructField(_CORRUPT, T.StringType(), True))
    return T.StructType(out)


def _json_object(text: Column, schema: T.StructType) -> Column:
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                                      "allowSingleQuotes": "false"})


def _one_object(text: Column) -> Column:
    """Whether the text is an object with nothing after it, given that it begins with a valid JSON value.

    Only where something follows a closing brace is the text read a second time.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return text.rlike(r"\A\s*\{") & F.when(text.rlike(r"\}\s*\S"), alone).otherwise(True)


# Row keys: columns no filter is written on after parsing.
_PASS_THROUGH = ("msg_partition", "msg_offset", "file_name", "line_no")


def select_by_verdict(assessed: DataFrame, columns: Sequence[str], accepted: bool = True) -> DataFrame:
    """Accepted (or rejected) rows of an ``assess_*`` result, projected to ``columns``.

    A plain ``where`` on a parsed column is pushed below the projection by
    Catalyst, which then copies the whole ``from_json`` call into the filter
    once per reference and parses each message several times.  Instead the
    row is a zero-or-one element array that is exploded (a ``Generate``), so
    every value is parsed exactly once.  Parsed columns come out of the
    ``Generate`` as new columns, so later filters on them stay above it; the
    row keys pass through unchanged, so a partitioning on them is kept.
    """
    keys = [c for c in columns if c in _PASS_THROUGH]
    rest = [c for c in columns if c not in _PASS_THROUGH]
    row = F.struct(*[F.col(c) for c in dict.fromkeys(rest + ["reject_reason"])])
    keep = (lambda r: r["reject_reason"].isNull()) if accepted else (lambda r: r["reject_reason"].isNotNull())
    out = assessed.select(*keys, F.inline(F.filter(F.array(row), keep)))
    return out.select(*columns)


# ---------------------------------------------------------------- platform logs

def platform_messages(messages: DataFrame, topic: str = PLATFORM_TOPIC) -> DataFrame:
    """Messages of the platform-log topic (a pushed-down filter on the scan)."""
    return messages.where(F.col("topic") == F.lit(topic))


def assess_platform_logs(messages: DataFrame, columns: Sequence[str] | None = None,
                         keep: Sequence[str] = ("msg_partition", "msg_offset", "msg_ts")) -> DataFrame:
    """Parse every message and mark it accepted or rejected.

    ``columns`` limits the parsed output to the named result columns (the
    declared schema then names only those fields plus the ones validity
    depends on), which keeps the JSON conversion narrow for aggregate jobs.
    Output: ``keep`` columns, the parsed columns and ``reject_reason``.
    """
    wanted = list(columns) if columns is not None else list(PLATFORM_COLUMNS)
    by_column = {c: j for j, (c, _) in PLATFORM_FIELDS.items()}
    json_names = [j for j, (c, _) in PLATFORM_FIELDS.items()
                  if c in wanted or j in ("createTime", "responseTimeLength")]
    parsed = _json_object(F.col("value"), _schema(PLATFORM_FIELDS, json_names))
    # Stage 1: parse.  Stage 2: each number's JSON type and text, once.  Stage
    # 3: plain-text rules.  Separate projections keep every step evaluated once
    # per row (Catalyst does not merge projections that would repeat them).
    df = messages.select(*keep, F.col("value"), parsed.alias("j"))
    strings = [F.col(f"j.{by_column[c]}").alias(c) for c in wanted
               if c not in ("event_ts", "duration", "success")]
    numbers = kind_and_text(F.col("j.createTime"), "ct") + kind_and_text(F.col("j.responseTimeLength"), "rt")
    if "success" in wanted:
        numbers += kind_and_text(F.col("j.success"), "su")
    df = df.select(*keep, "value", *strings, *numbers,
                   (F.col("j").isNull() | F.col(f"j.{_CORRUPT}").isNotNull() | ~_one_object(F.col("value")))
                   .alias("_not_object"))
    created = integer_or_digits_text(F.col("ct_kind"), F.col("ct_text"))
    duration = lenient_integer_text(F.col("rt_kind"), F.col("rt_text"))
    df = df.withColumn("_created", created).withColumn("_duration", duration)
    event_ts = epoch_ms_to_ts(F.col("_created"))
    reason = (F.when(F.col("value").isNull(), F.lit("null value"))
               .when(F.col("_not_object"), F.lit("not a JSON object"))
               .when(F.col("_created").isNull(), F.lit("missing or non-numeric createTime"))
               .when(event_ts.isNull(), F.lit("createTime out of range"))
               .when(F.col("_duration").isNull(), F.lit("non-numeric responseTimeLength")))

    out = []
    for c in wanted:
        if c == "event_ts":
            out.append(event_ts.alias(c))
        elif c == "duration":
            out.append(F.col("_duration").alias(c))
        elif c == "success":
            out.append(integer_or_digits_text(F.col("su_kind"), F.col("su_text"), "int").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*keep, *out, reason.alias("reject_reason"), F.col("value"))


def parse_platform_logs(messages: DataFrame, distinct: bool = True,
                        columns: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Typed platform-log rows, one per valid message.

    A message is one ``(msg_partition, msg_offset)``: a range landed twice is
    counted once (``distinct``), while a producer retry at a new offset is a
    separate message.  Repeated landings are exact copies, so a whole-row
    ``distinct`` equals de-duplication on the key and stays a hash aggregate.
    Valid means the value is one JSON object whose
    ``createTime`` is an integer or a string of digits, and whose
    ``responseTimeLength`` is missing, null, a number or a digit string.
    Strings are copied unchanged; missing fields are null; ``duration`` is 0
    when missing and truncated toward zero when decimal.  ``carry`` keeps
    message columns such as ``msg_ts`` next to the parsed ones.
    """
    msgs = platform_messages(messages)
    assessed = assess_platform_logs(msgs, columns)
    cols = list(columns) if columns is not None else list(PLATFORM_COLUMNS)
    out = select_by_verdict(assessed, ["msg_partition", "msg_offset", *cols, *carry])
    return out.distinct() if distinct else out


def split_malformed(messages: DataFrame, distinct: bool = True) -> DataFrame:
    """Platform messages the parser rejects, with their raw value and a reason.

    Accepted plus rejected equals the distinct messages of the topic.
    """
    assessed = assess_platform_logs(platform_messages(messages), columns=[])
    out = select_by_verdict(assessed, ["msg_partition", "msg_offset", "value", "msg_ts", "reject_reason"],
                            accepted=False)
    return out.distinct() if distinct else out


# ------------------------------------------------------------ access-log lines

def line_key(lines: DataFrame, keep: Sequence[str] | None = None) -> list[str]:
    """The columns that name a line: ``keep``, or what the input has of them (plain text files have no line numbers)."""
    return list(keep) if keep is not None else [c for c in LINE_KEY if c in lines.columns]


def assess_access_logs(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Parse lines of a dated prefix plus a JSON object; keep every line with a reason.

    The object is the text from the first ``{``; it must begin with one
    complete JSON object (text after it is ignored).  ``requestTime`` (integer
    or digit string) is required; ``useTime`` is 0 when missing or null.  The
    endpoint is the template of ``(method, reqUrl)`` without path truncation,
    and the day is the line's first 10 characters.
    """
    value, keep = F.col("value"), line_key(lines, keep)
    brace = F.instr(value, "{")
    body = F.when(brace > 0, F.substring(value, brace, 1 << 30))
    parsed = _json_object(body, _schema(ACCESS_FIELDS, ["method", "reqUrl", "requestTime", "srcIP", "useTime"]))
    df = lines.select(*keep, value, parsed.alias("j"))
    df = df.select(*keep, value, F.col("j.method").alias("method"), F.col("j.reqUrl").alias("url"),
                   F.col("j.srcIP").alias("ip"),
                   *kind_and_text(F.col("j.requestTime"), "rq"), *kind_and_text(F.col("j.useTime"), "ut"),
                   (F.col("j").isNull() | F.col(f"j.{_CORRUPT}").isNotNull()).alias("_no_object"))
    df = (df.withColumn("_request_ms", integer_or_digits_text(F.col("rq_kind"), F.col("rq_text")))
          .withColumn("use_time", lenient_integer_text(F.col("ut_kind"), F.col("ut_text")))
          .withColumn("endpoint", template_endpoint(F.col("method"), F.col("url"))))
    request_ts = epoch_ms_to_ts(F.col("_request_ms"))
    reason = (F.when(value.isNull(), F.lit("null value"))
               .when(F.col("_no_object"), F.lit("no JSON object"))
               .when(F.col("_request_ms").isNull(), F.lit("missing or non-numeric requestTime"))
               .when(request_ts.isNull(), F.lit("requestTime out of range"))
               .when(F.col("use_time").isNull(), F.lit("non-numeric useTime"))
               .when(F.col("endpoint").isNull(), F.lit("no endpoint template")))
    return df.select(
        *keep,
        F.substring(value, 1, 10).alias("day"),
        "method", "url", "endpoint",
        request_ts.alias("request_ts"),
        "ip", "use_time",
        reason.alias("reject_reason"),
        value,
    )


ACCESS_COLUMNS = ["day", "method", "url", "endpoint", "request_ts", "ip", "use_time"]


def parse_access_logs(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Accepted access-log lines as request rows (legacy stream parser)."""
    return select_by_verdict(assess_access_logs(lines, keep), [*line_key(lines, keep), *ACCESS_COLUMNS])


# --------------------------------------------------- regular-expression extraction

# Field patterns of the offline extractor.  Each must appear somewhere in the
# line, in any order, with no space around the colon.
EXTRACT_PATTERNS = {
    "method": r'method":"([A-Z]+)',
    "path": r'reqUrl":"(/[A-Za-z0-9./]*)',
    "request_time": r'requestTime":([0-9]+)',
    "ip": r'srcIP":"([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+)"',
    "use_time": r'useTime":([0-9]+)',
}


def assess_extracted_requests(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Extract method, path, time, IPv4 and duration by pattern; keep every line with a reason."""
    value, keep = F.col("value"), line_key(lines, keep)
    got = {k: F.regexp_extract(value, p, 1) for k, p in EXTRACT_PATTERNS.items()}
    request_ms = got["request_time"].try_cast("bigint")
    request_ts = epoch_ms_to_ts(request_ms)
    use_time = got["use_time"].try_cast("bigint")
    endpoint = template_endpoint(got["method"], got["path"])
    missing = [F.when(got[k] == "", F.lit(f"no {k}")) for k in EXTRACT_PATTERNS]
    reason = (F.when(value.isNull(), F.lit("null value"))
               .otherwise(F.coalesce(*missing,
                                     F.when(request_ts.isNull(), F.lit("requestTime out of range")),
                                     F.when(use_time.isNull(), F.lit("useTime out of range")),
                                     F.when(endpoint.isNull(), F.lit("no endpoint template")))))
    return lines.select(
        *keep,
        got["method"].alias("method"),
        got["path"].alias("path"),
        endpoint.alias("endpoint"),
        request_ts.alias("request_ts"),
        got["ip"].alias("ip"),
        use_time.alias("use_time"),
        reason.alias("reject_reason"),
        value,
    )


EXTRACT_COLUMNS = ["method", "path", "endpoint", "request_ts", "ip", "use_time"]


def extract_requests(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Offline requests: accepted lines with method, path, template, time, IPv4 and duration."""
    return select_by_verdict(assess_extracted_requests(lines, keep), [*line_key(lines, keep), *EXTRACT_COLUMNS])


__all__ = [
    "PLATFORM_TOPIC", "ACCESS_TOPIC", "PLATFORM_COLUMNS", "platform_messages",
    "assess_platform_logs", "parse_platform_logs", "split_malformed", "assess_access_logs",
    "parse_access_logs", "assess_extracted_requests", "extract_requests", "select_by_verdict",
]

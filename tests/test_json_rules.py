"""The platform parser against a plain-Python statement of its rules, on generated messages."""

import json
import math

from hypothesis import given, settings
from pyspark.sql import functions as F
from hypothesis import strategies as st

from apilens.functions.clock import MAX_EPOCH_MS
from apilens.operators import parse
from tests.helpers import messages

INT64 = 2 ** 63


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def expected(value):
    """(event ms, duration, success) for a valid message, None when rejected."""
    if value is None or value == "":
        return None
    try:
        d = json.loads(value)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    ct = d.get("createTime")
    if _is_int(ct):
        ms = ct
    elif isinstance(ct, str) and ct.isascii() and ct.isdigit():
        ms = int(ct)
    else:
        return None
    if not -INT64 <= ms < INT64 or abs(ms) > MAX_EPOCH_MS:
        return None
    rt = d.get("responseTimeLength")
    if rt is None:
        dur = 0
    elif _is_int(rt):
        dur = rt
    elif isinstance(rt, float):
        dur = math.trunc(rt) if math.isfinite(rt) else None
    elif isinstance(rt, str) and rt.isascii() and rt.isdigit():
        dur = int(rt)
    else:
        dur = None
    if dur is None or not -INT64 <= dur < INT64:
        return None
    su = d.get("success")
    if _is_int(su) and -2 ** 31 <= su < 2 ** 31:
        success = su
    elif isinstance(su, str) and su.isascii() and su.isdigit() and int(su) < 2 ** 31:
        success = int(su)
    else:
        success = None
    return ms, dur, success


numbers = st.one_of(st.integers(-10 ** 15, 10 ** 15), st.integers(-2 ** 70, 2 ** 70),
                    st.floats(allow_nan=False, allow_infinity=False, width=64),
                    st.floats(-1e6, 1e6).map(lambda x: round(x, 3)))
texts = st.one_of(st.integers(0, 10 ** 14).map(str), st.integers(-100, 100).map(str), st.sampled_from(
    ["", " 12", "12.5", "1e3", "x", "١٢", "0"]))
shapes = st.one_of(st.none(), numbers, texts, st.booleans(), st.just([1]), st.just({"a": 1}))


@st.composite
def message_values(draw):
    d = {}
    for field in ("createTime", "responseTimeLength", "success"):
        if draw(st.booleans()) or field == "createTime":
            d[field] = draw(shapes)
    d["url"] = "/a"
    return json.dumps(d)


@settings(max_examples=25, deadline=None)
@given(st.lists(message_values(), min_size=1, max_size=40))
def test_parser_follows_the_rules(spark, values):
    parsed = parse.parse_platform_logs(messages(spark, values), distinct=False,
                                       columns=["event_ts", "duration", "success"])
    got = {r["msg_offset"]: (r["ms"], r["duration"], r["success"])
           for r in parsed.select("msg_offset", F.unix_millis("event_ts").alias("ms"), "duration", "success").collect()}
    for i, v in enumerate(values):
        want = expected(v)
        have = got.get(100 + i)
        if want is None:
            assert have is None, v
        else:
            assert have is not None, v
            assert have == want, v

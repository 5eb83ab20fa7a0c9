from hypothesis import given, settings
from hypothesis import strategies as st

from apilens.functions.endpoints import template_endpoint

# (url, expected template with method GET)
CASES = [
    ("/1.1/person/k7%E6%B5%8B-42%E8%AF%95", "GET/1.1/person/{id}"),
    ("/1.1", "GET/1.1"),
    ("/api/v2/users", "GET/api/{id}/users"),
    ("/a/b/", "GET/a/b"),
    ("/a//b", "GET/a//b"),
    ("//7", "GET//{id}"),
    ("a/b/1", "GET/b/{id}"),
    ("/a/b?x=1", "GET/a/{id}"),
    ("/a/b?x=y", "GET/a/b?x=y"),
    ("/", None),
    ("abc", None),
    ("", None),
    (None, None),
    ("///", None),
    (" /1.1/x/9 ", "GET/1.1/x/{id}"),
    ("/1.1/o'brien/5|7", "GET/1.1/o'brien/{id}"),
    ("/文件/x1/y", "GET/文件/{id}/y"),
]


def _template(spark, pairs):
    df = spark.createDataFrame(pairs, "method STRING, url STRING")
    return [r[0] for r in df.select(template_endpoint("method", "url")).collect()]


def test_golden_templates(spark):
    got = _template(spark, [("GET", u) for u, _ in CASES])
    assert got == [e for _, e in CASES]


def test_null_method_is_written_null(spark):
    assert _template(spark, [(None, "/a/1")]) == ["null/a/{id}"]


def reference_template(method, url):
    """Brute-force statement of the rule, for comparison."""
    if url is None:
        return None
    u = url
    while u.endswith("/"):
        u = u[:-1]
    if "/" not in u:
        return None
    parts = u[u.index("/") + 1:].split("/")
    out = [parts[0]] + ["{id}" if any(c in "0123456789" for c in p) else p for p in parts[1:]]
    return ("null" if method is None else method) + "/" + "/".join(out)


urls = st.lists(st.sampled_from(["a", "1", "/", "x9", "?", "v2", "", "é", "%E5", " "]), max_size=8).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["GET", "post", None]), st.one_of(st.none(), urls)), min_size=1,
                max_size=20))
def test_matches_brute_force(spark, pairs):
    assert _template(spark, pairs) == [reference_template(m, u) for m, u in pairs]

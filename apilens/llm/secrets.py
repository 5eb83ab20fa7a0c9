"""Secrets in whole texts, told apart by how widely they are spread.

A credential that different texts of several owners or of many repositories
have is a copied example; any other is likely live.  Everything runs as
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .runtime import stored

#: Kind, pattern, group that holds the secret itself, fewest characters of that group.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
LIVE = "live"


def _matches(text: Column, kind: int) -> Column:
    """Matches of a kind in order, as (kind, gap, match, secret, digest): characters since the match before, of this one and of its secret.

    Empty where nothing matches, which a single pass over the text finds out.
    Secrets leave the text only as their SHA-256.
    """
    _, pattern, group, _ = KINDS[kind]
    # The part after the last match has no match of its own.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"))
    found = F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), lambda p: F.struct(
        F.lit(kind).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("match"),
        F.length(p["secret"]).alias("secret"), F.sha2(p["secret"], 256).alias("digest")))
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(MATCHES))


MATCHES = "array<struct<kind:int,gap:int,match:int,secret:int,digest:string>>"
SPANS = "array<struct<start:int,kind:int,end:int,secret_start:int,secret:string>>"


def secret_spans(docs: DataFrame, owner_col: str, repository_col: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (row, id, owner, repository, digest, spans), spans ordered by start, then kind.

    ``secret`` holds the SHA-256 of the secret, so that no credential leaves the text.
    ``digest`` is that of the whole text, null where it holds no secret.
    A match's place is the running sum of the lengths before it, so a text of very many matches takes one pass.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.md5(text).alias("digest"), F.concat(*(_matches(text, k) for k in range(len(KINDS)))).alias("matches")), "secret-matches")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.array(*(F.lit(n) for *_, n in KINDS)), F.col("kind") + 1)
    spans = (found.select("row", F.posexplode("matches").alias("nth", "m")).select("row", "nth", "m.*")
             .withColumn("end", F.sum(F.col("gap") + F.col("match")).over(so_far).cast("int")).where(F.col("secret") >= least)
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                 (F.col("end") - F.col("match")).alias("start"), "kind", "end", (F.col("end") - F.col("secret")).alias("secret_start"),
                 F.col("digest").alias("secret")))).alias("spans")))
    return (found.drop("matches").join(spans, "row", "left")
            .withColumn("digest", F.when(F.col("spans").isNotNull(), F.col("digest")))
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))))


def secret_ownership(spans: DataFrame) -> DataFrame:
    """How many owners and repositories hold each secret in texts of their own: (secret, owners, repositories).

    Equal texts count once, for the first of their owners and repositories.
    Counting goes by (secret, text), (secret, owner, repository), then
    (secret, owner), then secret, each combined within the tasks first, so the
    uses of a secret found in most of the corpus are counted in many tasks.
    """
    return (spans.select("digest", F.struct("owner", "repository").alias("place"), F.explode("spans.secret").alias("secret"))
            .groupBy("secret", "digest").agg(F.min("place").alias("place"))
            .select("secret", "place.owner", "place.repository").distinct()
            .groupBy("secret", "owner").agg(F.count(F.lit(1)).alias("repositories"))
            .groupBy("secret").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))


def scan_secrets(docs: DataFrame, owner_col: str, repository_col: str, id_col: str = "doc_id",
                 text_col: str = "text", example_owners: int = 2, example_repositories: int = 10) -> DataFrame:
    """Secrets of every text, with the live-looking ones marked: (id, spans, live).

    ``spans`` is an array of (start, kind, end) by start, then kind: the
    matches of ``KINDS`` and, as kind ``live``, the secrets that fewer than
    ``example_owners`` owners and fewer than ``example_repositories``
    repositories have, equal texts counted once.  Offsets are code points,
    ends exclusive; ``live`` counts the latter.

    A null text counts as empty, a null owner or repository as one unnamed
    owner or repository.  Repeated rows and null ids keep their rows; an
    empty table gives an empty result; other columns are not read.
    """
    found = stored(secret_spans(docs, owner_col, repository_col, id_col, text_col), "secret-spans")
    # Stored, so that the join below has no aggregate beside it and Spark can split the uses of one secret.
    owned = stored(secret_ownership(found).where(
        (F.col("owners") < F.lit(example_owners)) & (F.col("repositories") < F.lit(example_repositories))).select("secret"), "owned-secrets")
    each = found.select("row", F.explode("spans").alias("s")).select(
        "row", "s.secret", F.struct(F.col("s.secret_start").alias("start"), F.lit(len(KINDS)).alias("kind"),
                                    F.col("s.end").alias("end")).alias("span"))
    live = each.join(owned, "secret").groupBy("row").agg(F.collect_set("span").alias("live"))
    names = F.array(*(F.lit(k) for k, *_ in KINDS), F.lit(LIVE))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    merged = F.when(F.col("live").isNull(), base).otherwise(F.array_sort(F.concat(base, "live")))
    return (found.join(live, "row", "left")
            .select(F.col("id").alias(id_col), F.coalesce(F.size("live"), F.lit(0)).cast("bigint").alias("live"),
                    F.transform(merged, lambda s: F.struct(s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"),
                                                           s["end"].alias("end"))).alias("spans")))

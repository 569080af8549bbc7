"""Find secrets in texts, and tell live-looking ones from copied examples.

Three patterns find what looks like a secret by its form: values assigned to
names such as ``password``, access key ids and long hexadecimal strings. An
example from a manual turns up in many places, a live credential in one. So the
hashes of all these values are counted over the whole corpus by the repositories
and owners that hold them. Other long mixed strings are counted with them; they
only look like a secret when a single owner has them.

Everything here is SQL expressions; a pattern's places come from the lengths
of the matches and of what lies between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in reporting order: pattern, the group to measure, its fewest characters.
SECRETS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Long strings of mixed letters and digits, secrets only where one owner alone has them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}"


def _found(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Array of the pattern's matches in a text: kind, start, end, value."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>").alias("out"))

    def step(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + F.length(part["between"])
        end = begin + F.length(part["match"])
        span = F.struct(
            begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value")
        )
        kept = F.when(F.length(part["value"]) >= least, F.concat(so_far["out"], F.array(span))).otherwise(so_far["out"])
        return F.struct(end.alias("at"), kept.alias("out"))

    parts = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("between"), matches.alias("match"), values.alias("value"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda x: x["out"])).otherwise(start["out"])


def _joined(spans: Column, *more: str) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", *(x[name] for name in ("kind", "start", "end", *more)))), ",")


def scan_secrets(docs: DataFrame, id_column: str, text: str, owner: Column, repository: Column) -> DataFrame:
    """Secrets of every text, with their places in characters (ends exclusive).

    Returns the id, the number of secrets of each kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256``, the SHA-256 of their
    ``kind:start:end`` list, ``spans``, that list with the ``owned`` strings
    added, and ``n_owned`` and ``n_shared``: candidate strings that one owner
    alone has, and those seen with several owners. Candidates that overlap a
    secret of the three kinds are not reported again.

    ``n_live`` and ``n_copied`` tell the same of the secrets of the three kinds:
    how many have a value that one owner alone has, and how many one that
    several have. ``holders`` lists ``kind:start:end:owners:repositories`` for
    all of them and all candidates.

    NULL and empty texts hold nothing; a NULL owner or repository counts as
    one of its own. Rows with equal ids are reported each. Strings are
    compared by a 64-bit hash; only hashes and places are shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        *(_found(body, kind, k, *how).alias(kind) for k, (kind, how) in enumerate(SECRETS.items())),
        _found(body, "owned", len(SECRETS), CANDIDATE, 0, 20).alias("candidate"),
    )
    base = F.concat(*SECRETS)
    apart = lambda x: ~F.exists(F.col("base"), lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    hashed = lambda x: x.dropFields("value").withField("hash", F.xxhash64(x["value"]))
    rows = rows.withColumn("base", base).select(
        "id", "owner", "repository", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in SECRETS),
        F.transform(F.concat("base", F.filter("candidate", apart)), hashed).alias("found"),
    )
    from vinylgraph.runtime import materialize

    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))

    single = rows.select("row", "owner", "repository", F.explode("found").alias("x"))
    owners = single.groupBy("x.hash", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("hash").agg(
        F.count_distinct("owner").alias("owners"), F.count("one").alias("repositories")
    )
    held = F.col("x").dropFields("hash").withField("owners", F.col("owners")).withField("repositories", F.col("repositories"))
    judged = single.select("row", "x", F.col("x.hash").alias("hash")).join(owners, "hash").groupBy("row").agg(F.collect_list(held).alias("held"))

    def those(extra: bool, alone: bool) -> Column:
        return F.filter("held", lambda x: ((x["kind"] == "owned") == extra) & ((x["owners"] == 1) == alone))

    def number(spans: Column) -> Column:
        return F.when(F.col("held").isNull(), 0).otherwise(F.size(spans)).cast("long")

    listed = F.filter("found", lambda x: x["kind"] != "owned")
    place = lambda x: x.dropFields("owners", "repositories")
    owned = F.coalesce(F.transform(those(True, True), place), F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))
    return rows.join(judged, "row", "left").select(
        F.col("id").alias(id_column), *(f"n_{kind}" for kind in SECRETS), F.sha2(_joined(listed), 256).alias("base_sha256"),
        _joined(F.concat(F.transform(listed, lambda x: x.dropFields("hash")), owned)).alias("spans"),
        number(those(True, True)).alias("n_owned"), number(those(True, False)).alias("n_shared"),
        number(those(False, True)).alias("n_live"), number(those(False, False)).alias("n_copied"),
        F.coalesce(_joined(F.col("held"), "owners", "repositories"), F.lit("")).alias("holders"),
    )

"""Secrets in texts, told apart by how many owners hold them.

Three kinds of secret are found by their form: values assigned to a password
or token name, cloud access keys, and long hexadecimal strings.  Random-looking
bare tokens are a fourth kind, but such strings also occur in examples and
boilerplate, so their form alone proves little.  The whole corpus decides:
each value is counted by the distinct repositories and owners that hold it.
A value copied by several owners is an example; a value that one owner alone
holds looks live.  Bare tokens are reported only if they look live and are not
made of words, as names in source code are.  How many repositories hold a live
value says how far it has spread and where it must be replaced.

Everything is Spark SQL: patterns run on each text once, and only the found
values (few against the texts) are grouped, with partial counts before every
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solvestats.llm.names import unused_names
from solvestats.session import cut_lineage

# Owners from which on a value counts as a widely copied example.
EXAMPLE_OWNERS = 3

_VALUE = "[A-Za-z0-9+/_.=-]"
# Kind, pattern, group that holds the value, and the value's least length.
KINDS = [
    ("assign", rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE}+)""", 1, 8),
    ("access", r"(AKIA[A-Z0-9]{12,})", 1, 16),
    ("hex", r"([0-9a-f]{32,})", 1, 32),
    ("bare", r"(?<![A-Za-z0-9+/_.=-])((?=[A-Za-z0-9_]*[a-z])(?=[A-Za-z0-9_]*[A-Z])(?=[A-Za-z0-9_]*[0-9])"
             r"[A-Za-z0-9_]{24,})(?![A-Za-z0-9+/_=-])", 1, 24),
]
BASE_KINDS = ["assign", "access", "hex"]
# A word within a name such as ``readAllLines``.  Words make up about a fifth of
# a random token of letters and digits, and most of a name.
_NAME_WORD = "[A-Z]?[a-z]{3,}|[A-Z]{4,}"


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _random_looking(value: str) -> Column:
    """Whether words make up less than half of a value."""
    return 2 * F.char_length(F.regexp_replace(value, _NAME_WORD, "")) > F.char_length(value)


def _doc() -> list[Column]:
    """What a document's rows are recognised by: its id and its text."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version")]


def _found(docs: DataFrame, order: int, pattern: str, group: int, least: int) -> DataFrame:
    """Matches of one pattern: place in the text in code points, and value.

    Splitting at the pattern gives the gaps between its matches, so a match
    starts after all gaps and matches before it.
    """
    regex = F.lit(pattern)
    matches = F.arrays_zip(
        F.split("text", pattern, -1).alias("gap"),
        F.regexp_extract_all("text", regex, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", regex, F.lit(group)).alias("value"),
    )
    listed = (
        docs.filter(F.col("text").rlike(pattern))
        .select("doc_id", "version", "owner", "repository", F.posexplode(matches).alias("i", "m"))
        .filter("m.match IS NOT NULL")
        .select("doc_id", "version", "owner", "repository", "i", F.char_length("m.gap").alias("gap"),
                F.char_length("m.match").alias("length"), F.col("m.value").alias("value"))
        .distinct()
    )
    so_far = Window.partitionBy("doc_id", "version", "owner", "repository").orderBy("i")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (
        listed.withColumn("end", end)
        .filter(F.char_length("value") >= least)
        .filter(F.lit(order < len(BASE_KINDS)) | _random_looking("value"))
        .select("doc_id", "version", "owner", "repository", F.lit(order).alias("kind"),
                (F.col("end") - F.col("length")).alias("start"), "end", F.sha2("value", 256).alias("value"))
    )


def secret_spans(docs: DataFrame, owner: str | None = None, repository: str | None = None) -> DataFrame:
    """Every secret found: ``doc_id``, ``version``, ``kind`` (place in
    ``KINDS``), ``start``, ``end``, ``example`` and ``repositories`` (how many
    hold the value).

    Places are in code points, end exclusive.  ``owner`` and ``repository``
    name columns of ``docs``; without an owner column all documents have one
    owner.  ``version`` is a hash of the text, so that several texts under one
    doc_id keep their own spans.
    """
    named = docs.select(
        *_doc(), "text",
        (F.col(owner).cast("string") if owner else F.lit("")).alias("owner"),
        (F.col(repository).cast("string") if repository else F.lit("")).alias("repository"))
    found = None
    for order, (_, pattern, group, least) in enumerate(KINDS):
        own = _found(named, order, pattern, group, least)
        found = own if found is None else found.unionByName(own)
    # Both uses below would search all texts again.
    found = cut_lineage(found, "found_secrets")
    spread = (
        found.groupBy("value", "owner", "repository").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = found.join(spread, "value").withColumn("example", F.col("owners") >= EXAMPLE_OWNERS)
    bare = len(BASE_KINDS)
    spans = judged.filter((F.col("kind") < bare) | ~F.col("example"))
    return spans.groupBy("doc_id", "version", "kind", "start", "end").agg(
        F.max("example").alias("example"), F.max("repositories").alias("repositories"))


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str | None = None, repository: str | None = None) -> DataFrame:
    """Secrets per document; one row per row of ``docs``.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (hash of the list of those spans), ``spans`` (the list of
    all spans, live-looking bare tokens included), ``n_live`` and
    ``n_example`` (spans whose value one or two owners hold, or more) and
    ``live_repositories`` (how many repositories hold the most widely spread
    live value; 0 without one).  A null or empty text holds none.
    """
    listed = secret_spans(docs, owner, repository).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "example", "repositories"))).alias("found"))
    rows = docs.select(*_doc()).alias("d").join(
        listed.alias("s"), F.expr("d.doc_id <=> s.doc_id AND d.version = s.version"), "left"
    ).select("d.doc_id", F.coalesce("found", F.array().cast(listed.schema["found"].dataType)).alias("found"))
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))

    def number(test) -> Column:
        return F.size(F.filter("found", test)).cast("long")

    def of_kind(i: int) -> Column:
        return number(lambda s: s["kind"] == i)

    return rows.select(
        "doc_id",
        *[of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
        number(lambda s: ~s["example"]).alias("n_live"),
        number(lambda s: s["example"]).alias("n_example"),
        F.coalesce(F.array_max(F.transform(F.filter("found", lambda s: ~s["example"]), lambda s: s["repositories"])),
                   F.lit(0)).cast("long").alias("live_repositories"),
    )


def redact_secrets(docs: DataFrame, owner: str | None = None, repository: str | None = None,
                   mark: str = "<secret>") -> DataFrame:
    """``docs`` with every secret found replaced by ``mark``; other columns and
    texts without secrets stay as they are."""
    earlier = Window.partitionBy("doc_id", "version").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        secret_spans(docs, owner, repository)
        .withColumn("kept_from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kept_from"))).alias("cuts"))
    )
    doc, version, found = unused_names(docs, 3)
    cuts = cuts.toDF(doc, version, found)
    before = F.transform(F.filter(found, lambda s: s["start"] >= s["kept_from"]), lambda s: F.concat(
        F.substring(F.col("text"), (s["kept_from"] + 1).cast("int"), (s["start"] - s["kept_from"]).cast("int")),
        F.lit(mark)))
    rest = F.substring(F.col("text"), (F.array_max(F.transform(found, lambda s: s["end"])) + 1).cast("int"),
                       F.char_length("text"))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.concat(F.array_join(before, ""), rest))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(version))
    return docs.join(cuts, same, "left").withColumn("text", text).select(docs.columns)

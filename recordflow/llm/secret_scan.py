"""Secrets in texts, found with Spark's own functions: strong patterns alone, weak ones by their company.

Some texts are secrets by their form: an assignment to ``password``, an access key id, a long run of
hexadecimal digits. Other parts of a credential - a user name, an endpoint, a random-looking word - are
everyday text on their own. They are reported only where a complementary part lies within the same
scope: at most ``SCOPE`` characters lie between the end of one and the start of the other. Parts are joined by
document and scope on all bins that they cover, so a part meets only its neighbours, however many a document has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import stored

SCOPE = 200

# kind: (pattern, group whose length counts, characters it needs)
STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
WEAK = {
    "user": (r"""\b(?i:user|username|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""", 1, 3),
    "blob": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
    "endpoint": (r"""\b(?:https?|s3|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
}
# What each kind is a part of: a credential has an identifier, a secret and a place to use it.
ROLE = {"access": "identifier", "user": "identifier", "assign": "secret", "hex": "secret", "blob": "secret", "endpoint": "endpoint"}
KINDS = [*STRONG, *WEAK]

_SPANS = "array<struct<start: bigint, end: bigint, kind: int>>"


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` makes of each value and all before it. Every round joins twice as many, so that a text with a
    thousand times the matches takes little over a thousand times as long."""
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def join(held: Column, turn: Column) -> Column:
        back = F.least(F.pow(F.lit(2), turn).cast("int"), F.size(held))
        earlier = F.concat(F.array_repeat(F.lit(None).cast("bigint"), back), F.slice(held, F.lit(1), F.size(held) - back))
        return F.zip_with(held, earlier, lambda own, other: F.when(other.isNull(), own).otherwise(combine(own, other)))

    return F.aggregate(rounds, values, join)


def _spans(text: Column, kind: str) -> Column:
    """Start, end (exclusive, in characters) and kind of the pattern's leftmost matches that are long enough.

    The text between matches gives their places: each ends where the texts and matches up to it end.
    """
    pattern, group, least = (STRONG | WEAK)[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.transform(whole, F.length)
    steps = F.zip_with(gaps, sizes, lambda gap, size: (gap + F.coalesce(size, F.lit(0))).cast("bigint"))
    parts = F.arrays_zip(_running(steps, lambda own, other: own + other).alias("end"), sizes.alias("size"), F.transform(counted, F.length).alias("counted"))
    long_enough = F.filter(parts, lambda part: part["counted"] >= least)
    held = F.transform(
        long_enough,
        lambda part: F.struct((part["end"] - part["size"]).alias("start"), part["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind")),
    )
    enough = {"hex": f"[0-9a-f]{{{least}}}"}.get(kind, pattern)  # most texts have no match at all
    return F.when(text.rlike(enough), held).otherwise(F.array().cast(_SPANS))


def _apart(weak: Column, strong: Column) -> Column:
    """The weak spans that no strong one overlaps.

    In the order of their starts, a span is overlapped by an earlier one that ends behind its start or by a later one
    that starts before its end; so each is compared with two places, however many there are.
    """
    spans = F.array_sort(F.concat(weak, strong))
    is_strong = lambda span: span["kind"] < len(STRONG)
    until = _running(F.transform(spans, lambda span: F.when(is_strong(span), span["end"])), F.greatest)
    following = F.reverse(_running(F.reverse(F.transform(spans, lambda span: F.when(is_strong(span), span["start"]))), F.least))
    parts = F.arrays_zip(spans.alias("span"), until.alias("until"), following.alias("following"))

    def free(part: Column) -> Column:
        span = part["span"]
        return ~is_strong(span) & F.coalesce(part["until"] <= span["start"], F.lit(True)) & F.coalesce(part["following"] >= span["end"], F.lit(True))

    kept = F.transform(F.filter(parts, free), lambda part: part["span"])
    return F.when((F.size(weak) > 0) & (F.size(strong) > 0), kept).otherwise(weak)


def _written(spans: Column) -> Column:
    """kind:start:end of each span, by start and then by kind."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every span of every text that is a secret, or part of one.

    Returns ``id_column``, ``text_hash`` (of the text, so that rows with one id can be told apart), ``base_spans`` (strong kinds) and ``linked_spans`` (weak kinds with a complementary
    part in scope) as arrays of start, end and kind, an index into ``KINDS``. A null text is an empty one.
    Equal rows give equal results; a null id is a value like any other. Weak spans that overlap strong
    ones are part of them and not listed again.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.select(F.col(id_column), text.alias("_text"))
    found = rows.select(
        id_column,
        F.xxhash64("_text").alias("_hash"),
        F.concat(*(_spans(F.col("_text"), kind) for kind in STRONG)).alias("base_spans"),
        F.concat(*(_spans(F.col("_text"), kind) for kind in WEAK)).alias("_weak"),
    )
    found = stored(found.withColumn("_weak", _apart(F.col("_weak"), F.col("base_spans"))), "secret_parts")
    roles = F.array(*(F.lit(ROLE[kind]) for kind in KINDS))
    parts = (
        found.where(F.size("_weak") > 0)
        .select(F.col(id_column).alias("id"), "_hash", F.explode(F.concat("base_spans", "_weak")).alias("part"))
        .distinct()
        .select("id", "_hash", "part", roles[F.col("part.kind")].alias("role"))
    )
    first, last = F.floor(F.col("part.start") / SCOPE), F.floor(F.col("part.end") / SCOPE)
    around = parts.withColumn("bin", F.explode(F.sequence(first - 1, last + 1)))
    within = parts.where(F.col("part.kind") >= len(STRONG)).withColumn("bin", F.explode(F.sequence(first, last)))
    weak, other = within.alias("w"), around.alias("o")
    linked = (
        weak.join(
            other,
            F.col("w.id").eqNullSafe(F.col("o.id"))
            & (F.col("w._hash") == F.col("o._hash"))
            & (F.col("w.bin") == F.col("o.bin"))
            & (F.col("w.role") != F.col("o.role"))
            & (F.col("w.part.start") - F.col("o.part.end") <= SCOPE)
            & (F.col("o.part.start") - F.col("w.part.end") <= SCOPE),
            "left_semi",
        )
        .groupBy("id", "_hash")
        .agg(F.collect_set("part").alias("linked_spans"))
        .withColumnRenamed("_hash", "hash")
    )
    joined = found.join(linked, found[id_column].eqNullSafe(linked["id"]) & (found["_hash"] == linked["hash"]), "left")
    return joined.select(id_column, F.col("_hash").alias("text_hash"), "base_spans", F.coalesce("linked_spans", F.array().cast(_SPANS)).alias("linked_spans"))


def report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts, a digest of the strong spans and the written list of all spans, for each row of ``find_secrets``."""
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    return found.select(
        id_column,
        *(count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(_written(F.col("base_spans")), 256).alias("base_sha256"),
        _written(F.concat("base_spans", "linked_spans")).alias("spans"),
    )


def redacted(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """``text`` with each stretch that spans cover replaced by ``mark``; overlapping spans give one mark."""
    pairs = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].cast("bigint").alias("start"), s["end"].cast("bigint").alias("end"))))
    covered = _running(F.transform(pairs, lambda s: s["end"]), F.greatest)
    # Where the spans before each one end, and with it the text that stays.
    before = F.concat(F.array(F.lit(-1).cast("bigint")), covered)
    parts = F.arrays_zip(before.alias("before"), pairs.alias("span"))

    def kept(part: Column) -> Column:
        start, done = part["span"]["start"], F.greatest(part["before"], F.lit(0))
        between = text.substr((done + 1).cast("int"), (start - done).cast("int"))
        rest = text.substr((done + 1).cast("int"), F.length(text))
        return F.when(part["span"].isNull(), rest).when(start > part["before"], F.concat(between, F.lit(mark))).otherwise("")

    return F.when(F.size(spans) > 0, F.array_join(F.transform(parts, kept), "")).otherwise(text)

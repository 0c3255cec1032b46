"""Finding credentials in texts, and credentials made of several parts.

Strong patterns (assignments to secret-like names, access key ids, long hex
strings) count wherever they occur.  A long random-looking string, a login name or
an endpoint alone is weak evidence: such parts are joined by their positions, and
reported only where they complete each other within one scope.  An access key id
completes a string by itself; a login name does so only with an endpoint.  All work
is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: In the order in which spans of the same start are listed.
STRONG = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}

WEAK = {
    "name": r"""\b(?i:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}""",
    # An access key id is no secret that could complete itself.
    "key": r"(?<![A-Za-z0-9+/])(?!AKIA[A-Z0-9]{16,}(?![A-Za-z0-9+/]))(?=[A-Za-z+/]{0,31}[0-9])(?=[a-z0-9+/]{0,31}[A-Z])[A-Za-z0-9+/]{32,}={0,2}",
    "endpoint": r"""\b(?:https?|wss?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""",
}

KINDS = [*STRONG, *WEAK]
SPAN = "struct<start: int, kind: int, stop: int>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often it stands in there."""
    return F.get(F.transform(F.array(value), use), 0)


def in_chunks(items: Column, work: Callable[[Column, Column], Column]) -> Column:
    """An array of `work(earlier items, items of the chunk)` for each chunk of an array.

    Chunks are about as long as they are many.  Steps that copy what they have gathered so
    far do so within a chunk, so their work doesn't grow with the square of the items.
    """
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    starts = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1, F.greatest(size, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: work(F.slice(items, 1, at), F.slice(items, at + 1, size)))


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of SPAN, in code points.

    A text is what lies between its matches and the matches in turn, so running
    sums of both lengths give the positions.
    """
    number = KINDS.index(kind)

    def measured(gap: Column, match: Column) -> Column:
        kept = match.isNotNull()
        if kind == "assign":
            kept &= F.length(F.regexp_extract(match, pattern, 2)) >= 6
        return F.struct(F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("match"), kept.alias("kept"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        stop = start + piece["match"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(piece["kept"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    def positions(earlier: Column, chunk: Column) -> Column:
        at = F.aggregate(earlier, F.lit(0), lambda total, piece: total + piece["gap"] + piece["match"])
        start = F.struct(at.alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(chunk, start, step, lambda done: done["spans"])

    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), measured)
    found = bound(pieces, lambda pieces: F.flatten(in_chunks(pieces, positions)))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def linked_parts(texts: DataFrame, scope: int) -> DataFrame:
    """text_key and the spans of weak parts that complete each other within `scope` characters.

    A range window over a text's parts joins each with those whose start is near.
    """
    ids, names, keys, endpoints = (KINDS.index(kind) for kind in ("access", "name", "key", "endpoint"))
    text = F.col("text")
    complete = text.rlike(WEAK["key"]) & (text.rlike(STRONG["access"]) | text.rlike(WEAK["endpoint"]))
    parts = texts.where(complete).select(
        "text_key", F.explode(F.concat(spans_of(text, "access", STRONG["access"]), *[spans_of(text, kind, pattern) for kind, pattern in WEAK.items()])).alias("span")
    )
    near = Window.partitionBy("text_key").orderBy("span.start").rangeBetween(-scope, scope)

    def has(*kinds: int) -> Column:
        return F.max(F.col("span.kind").isin(*kinds)).over(near)

    together = (F.col("span.kind") == keys) & has(ids) | has(keys) & has(endpoints) & has(names, ids)
    linked = parts.withColumn("together", together).where(F.col("together") & F.col("span.kind").isin(names, keys, endpoints))
    return linked.groupBy("text_key").agg(F.collect_set("span").alias("linked"))


def with_credentials(docs: DataFrame, column: str = "credentials", scope: int = 400) -> DataFrame:
    """`docs` with an array of spans (start, kind as an index of KINDS, stop) in `column`, sorted.

    One row per input row; a null or empty text has none.  Positions count code points.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Copies of a text have different keys by their ids, so that they don't meet in one task.
    key = F.sha2(F.concat_ws(":", F.col("doc_id").cast("string"), text), 256).alias("text_key")
    texts = docs.select(text.alias("text"), key)
    strong = reduce(F.concat, [spans_of(text, kind, pattern) for kind, pattern in STRONG.items()])
    own = docs.select(F.struct("*").alias("doc"), key, strong.alias("strong"))
    joined = own.join(linked_parts(texts, scope), "text_key", "left")
    spans = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return joined.select("doc.*", spans.alias(column))


def listed(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["stop"])), ",")


def redact_credentials(docs: DataFrame, placeholder: str = "[credential]") -> DataFrame:
    """`docs` with every credential in `text` replaced; all rows and columns stay, and n_chars follows where it exists."""
    spans = next(name for name in ("credentials", "credential_spans", "credential_spans_found") if name not in docs.columns)
    found = with_credentials(docs, spans)
    text = F.col("text")

    def clean_part(earlier: Column, chunk: Column) -> Column:
        """The text from where earlier spans end to where the chunk's do."""
        before = F.coalesce(F.array_max(F.transform(earlier, lambda span: span["stop"])), F.lit(0))
        after = F.greatest(before, F.array_max(F.transform(chunk, lambda span: span["stop"])))

        def cut(part: Column) -> Column:
            def step(done: Column, span: Column) -> Column:
                between = F.substring(part["text"], done["at"] - part["before"] + 1, span["start"] - done["at"])
                out = F.when(span["start"] >= done["at"], F.concat(done["out"], between, F.lit(placeholder))).otherwise(done["out"])
                return F.struct(F.greatest(done["at"], span["stop"]).alias("at"), out.alias("out"))

            return F.aggregate(chunk, F.struct(part["before"].alias("at"), F.lit("").alias("out")), step, lambda done: done["out"])

        return bound(F.struct(before.alias("before"), F.substring(text, before + 1, after - before).alias("text")), cut)

    end = F.array_max(F.transform(spans, lambda span: span["stop"]))
    clean = F.concat(F.array_join(in_chunks(F.col(spans), clean_part), ""), F.substring(text, end + 1, F.length(text)))
    found = found.withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return found.select(docs.columns)


def credential_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of strong credentials of each kind, and all spans found."""
    docs = with_credentials(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    strong = F.filter("credentials", lambda span: span["kind"] < len(STRONG))
    kinds = F.transform("credentials", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(STRONG)]
    return docs.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("credentials")).alias("spans"))

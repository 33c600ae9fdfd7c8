"""Find secrets in whole texts, and the parts of credentials that only count together.

Some strings are secrets on their own: an assigned password, a cloud access key, a long run
of hex digits. Others mean something only next to their complements: a user name, an opaque
token, the address of a service. These weak parts are linked by an interval join within a
scope of the text and reported only where a credential's parts meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mycoflow.session import cut_lineage

#: Patterns of secrets that are reported wherever they occur, in the order of equal starts.
STRONG = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{16,}",
}
#: Patterns of weak parts, by the role they play in a credential.
WEAK = {
    "identifier": r"(?i:\b(?:user|user_?name|login|account|client_?id)\b)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9._@-]{3,}+"
                  r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]++",
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+",
    "endpoint": r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]*+://[^\s\"'<>]++|(?i:\b(?:host|server|endpoint)\b)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9.-]{3,}+",
}
#: The role that a secret of each kind plays.
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier",
         "identifier": "identifier", "endpoint": "endpoint"}
#: Parts further apart than this many characters do not belong together.
SCOPE = 300
KINDS = [*STRONG, *WEAK]
#: Characters of a text that are rebuilt at a time.
CHUNK = 16_384


def _running(values: Column, combine, zero) -> Column:
    """What ``combine`` makes of each value and all before it.

    The array is cut into pieces of about the square root of its length, so that building the
    results never copies a long array again and again.
    """
    def within(part: Column, first: Column) -> Column:
        """``first``, then one result per value."""
        return F.aggregate(part, F.array(first), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))

    start = F.lit(zero).cast("long")

    def all_parts(parts: Column) -> Column:
        firsts = within(F.transform(parts, lambda part: F.aggregate(part, start, combine)), start)
        return F.flatten(F.zip_with(parts, F.slice(firsts, F.lit(1), F.size(parts)),
                                    lambda part, first: F.slice(within(part, first), F.lit(2), F.size(part))))

    def cut(own: Column) -> Column:
        size = F.size(own["values"])
        last = F.greatest(F.ceil(size / own["width"]) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(own["values"], i * own["width"] + 1, own["width"]))

    width = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    return _let(_let(F.struct(values.alias("values"), width.alias("width")), cut), all_parts)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, also where ``body`` uses it inside other functions."""
    return F.transform(F.array(value), body)[0]


def _find(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern as (start, rank, end, kind, value), in code points.

    The pieces between the matches give their places: each starts where the text before it ends.
    """
    def place(matches: Column) -> Column:
        sizes = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                           lambda gap, value: (F.length(gap) + F.length(value)).cast("long"))
        return F.zip_with(_let(sizes, lambda x: _running(x, lambda a, b: a + b, 0)), matches, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
            F.lit(kind).alias("kind"), value.alias("value")))

    empty = F.array().cast("array<struct<start:long,rank:int,end:long,kind:string,value:string>>")
    return F.when(text.rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)).otherwise(empty)


def _strong(text: Column) -> Column:
    """All secrets that stand alone."""
    assigned = F.filter(_find(text, "assign", STRONG["assign"]),
                        lambda s: F.length(F.regexp_extract(s["value"], STRONG["assign"], 2)) >= 12)
    access = F.filter(_find(text, "access", STRONG["access"]), lambda s: F.length(s["value"]) >= 18)
    return F.concat(assigned, access, _find(text, "hex", STRONG["hex"]))


def _parts(found: DataFrame) -> DataFrame:
    """One row per part: which text, where, and its role in a credential."""
    role = F.element_at(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair)), F.col("s.kind"))
    return (found.dropDuplicates(["row"]).select("row", F.explode(F.concat("strong", "weak")).alias("s"))
            .select("row", "s", role.alias("role")))


def _linked(found: DataFrame) -> DataFrame:
    """(row, linked): the weak parts of each text whose complements lie within their scope.

    An identifier and a secret complement each other; an endpoint needs both. Parts are joined
    on the text and on stretches of SCOPE characters, so a part meets only its neighbourhood.
    """
    parts = _parts(found)
    stretch = F.expr(f"s.start div {SCOPE}")
    weak = (parts.where(F.col("s.kind").isin(*WEAK))
            .withColumn("stretch", F.explode(F.sequence(stretch - 1, F.expr(f"(s.end + {SCOPE}) div {SCOPE}")))))
    # A long part reaches over several stretches; its neighbours may lie in any of them.
    other = parts.withColumn("stretch", F.explode(F.sequence(stretch, F.expr(f"(s.end - 1) div {SCOPE}"))))
    a, b = weak.alias("a"), other.alias("b")
    near = ((F.col("a.row") == F.col("b.row")) & (F.col("a.stretch") == F.col("b.stretch")) & (F.col("a.role") != F.col("b.role"))
            & (F.col("b.s.start") < F.col("a.s.end") + SCOPE) & (F.col("b.s.end") > F.col("a.s.start") - SCOPE)
            # A string that two patterns find is one part, not two.
            & ((F.col("b.s.start") >= F.col("a.s.end")) | (F.col("b.s.end") <= F.col("a.s.start"))))
    met = (a.join(b, near).groupBy("a.row", "a.s", "a.role")
           .agg(F.max((F.col("b.role") == "secret").cast("int")).alias("secret"),
                F.max((F.col("b.role") == "identifier").cast("int")).alias("identifier")))
    complete = (F.when(F.col("role") == "endpoint", F.col("secret") + F.col("identifier") == 2)
                .when(F.col("role") == "secret", F.col("identifier") == 1).otherwise(F.col("secret") == 1))
    return met.where(complete).groupBy("row").agg(F.collect_list("s").alias("linked"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, row, secrets) for every row of ``docs`` (doc_id, text).

    ``secrets`` lists (start, end, kind) in code points, end exclusive, by start and then in the
    order of KINDS. ``row`` is a hash of id and text that finds the text again. Spans of
    different kinds may overlap. A null or empty text has none; repeated rows stay; a null
    doc_id is kept; other columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    weak = F.concat(*(_find(text, kind, pattern) for kind, pattern in WEAK.items()))
    found = cut_lineage(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                                    _strong(text).alias("strong"), weak.alias("weak")))
    some = found.where(F.size("weak") > 0)
    spans = F.transform(F.sort_array(F.concat("strong", F.coalesce("linked", F.array()))),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return found.join(_linked(some), "row", "left").select("doc_id", "row", spans.alias("secrets"))


def _merged(spans: Column) -> Column:
    """Sorted spans as (start, end), with those that overlap made one."""
    def merge(ends: Column) -> Column:
        before = F.concat(F.array(F.lit(0).cast("long")), F.slice(ends, F.lit(1), F.size(ends) - 1))
        firsts = F.filter(F.zip_with(spans, before, lambda s, b: F.struct(s["start"].alias("start"), b.alias("before"))),
                          lambda s: s["start"] >= s["before"])
        return _let(firsts, lambda own: F.zip_with(
            own, F.concat(F.slice(F.transform(own, lambda s: s["before"]), F.lit(2), F.size(own)), F.slice(ends, -1, 1)),
            lambda s, end: F.struct(s["start"].alias("start"), end.alias("end"))))

    return _let(_running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), 0), merge)


def _cut_out(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` in place of each span.

    It is rebuilt in stretches of CHUNK characters, since finding a place takes time in proportion
    to what lies before it.
    """
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def rebuilt(chunk: Column, i: Column) -> Column:
        low = i.cast("long") * CHUNK
        inside = F.transform(F.filter(spans, lambda s: (s["end"] > low) & (s["start"] < low + CHUNK)), lambda s: F.struct(
            F.greatest(s["start"] - low, F.lit(0)).cast("int").alias("start"), F.least(s["end"] - low, F.lit(CHUNK)).cast("int").alias("end"),
            F.when(s["start"] >= low, mark).otherwise("").alias("mark")))

        def join(own: Column) -> Column:
            edges = F.zip_with(F.concat(F.array(F.lit(0)), F.transform(own, lambda s: s["end"])),
                               F.concat(F.transform(own, lambda s: s["start"]), F.array(F.lit(CHUNK))),
                               lambda a, b: F.substr(chunk, a + 1, b - a))
            marks = F.concat(F.transform(own, lambda s: s["mark"]), F.array(F.lit("")))
            return F.array_join(F.zip_with(edges, marks, lambda gap, m: F.concat(gap, m)), "")

        return _let(inside, join)

    return F.array_join(F.transform(chunks, rebuilt), "")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one.

    All rows and columns stay, whatever their names; texts without secrets are unchanged, null ones
    included.
    """
    row, spans = (free_name(docs, name) for name in ("secret_row", "secret_spans"))
    found = (scan_secrets(docs).where(F.size("secrets") > 0).dropDuplicates(["row"])
             .select(F.col("row").alias(row), _merged(F.col("secrets")).alias(spans)))
    clean = _cut_out(F.col("text"), F.col(spans), mark)
    joined = docs.join(found, F.xxhash64("doc_id", "text") == F.col(row), "left")
    return joined.select(*(F.when(F.col(row).isNull(), F.col("text")).otherwise(clean).alias("text")
                           if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name

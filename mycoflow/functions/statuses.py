"""The recommendation state machine as Column expressions and small tables."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognised stored statuses, by kind.
ACTIVE = ("pending", "viewed", "rejected")
TERMINAL = ("accepted", "expired")
STATUSES = ACTIVE + TERMINAL

# Recognised workflow events.
EVENTS = ("view", "accept", "reject", "expire")

# Legal transitions: (status, event) -> new status. Anything else is illegal.
TRANSITIONS = {
    ("pending", "view"): "viewed",
    ("pending", "expire"): "expired",
    ("viewed", "accept"): "accepted",
    ("viewed", "reject"): "rejected",
    ("viewed", "expire"): "expired",
    ("rejected", "accept"): "accepted",
    ("rejected", "expire"): "expired",
}


def status_kind(col: Column) -> Column:
    """``active`` or ``terminal`` for recognised statuses (exact text), else NULL."""
    return (F.when(col.isin(*ACTIVE), "active")
            .when(col.isin(*TERMINAL), "terminal")
            .otherwise(F.lit(None).cast("string")))


def is_event(col: Column) -> Column:
    """True exactly for the recognised event names; NULL gives false."""
    return F.coalesce(col.isin(*EVENTS), F.lit(False))


def next_status(status: Column, event: Column, transitions: dict | None = None) -> Column:
    """The status a legal transition leads to, NULL when the pair is illegal."""
    transitions = transitions or TRANSITIONS
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(
        (f"{s}\u0000{e}", n) for (s, e), n in transitions.items())])
    return F.try_element_at(lookup, F.concat(status, F.lit("\u0000"), event))


def longest_path(transitions: dict | None = None) -> int:
    """Most transitions any recommendation can go through; raises if the table has a cycle.

    The command replay runs this many passes.
    """
    transitions = transitions or TRANSITIONS
    graph: dict[str, set[str]] = {}
    for (s, _), n in transitions.items():
        graph.setdefault(s, set()).add(n)
    memo: dict[str, int] = {}
    visiting: set[str] = set()

    def depth(s: str) -> int:
        if s in memo:
            return memo[s]
        if s in visiting:
            raise ValueError("transition table has a cycle")
        visiting.add(s)
        d = max((1 + depth(n) for n in graph.get(s, ())), default=0)
        visiting.discard(s)
        memo[s] = d
        return d

    return max((depth(s) for s in graph), default=0)


def paths(start: str = "pending", transitions: dict | None = None) -> list[tuple[str, ...]]:
    """Every run of statuses from ``start`` to one that no transition leaves."""
    transitions = transitions or TRANSITIONS
    onward = sorted({n for (s, _), n in transitions.items() if s == start})
    return [(start, *rest) for n in onward for rest in paths(n, transitions)] or [(start,)]


def status_tag(col: Column) -> Column:
    """Tagged status object of the response shape; unrecognised text shows as Active/Pending."""
    tag = F.when(col.isin(*TERMINAL), "Terminal").otherwise("Active")
    contents = (F.when(col == "viewed", "Viewed").when(col == "rejected", "Rejected")
                .when(col == "accepted", "Accepted").when(col == "expired", "Expired")
                .otherwise("Pending"))
    return F.struct(tag.alias("tag"), contents.alias("contents"))

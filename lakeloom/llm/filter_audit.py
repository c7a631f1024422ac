"""How document filters interact: what each removes, in every order they could run in.

A document fails some of the filters.  For each part of the corpus the failures are
summed up in a decision diagram: a level for each filter, a branch for passing and one
for failing it, and the number of documents below every node.  Two neighbouring
levels can be swapped without looking at documents again, so a walk through all orders
is one swap after another.  In each order, the path that passes every filter tells what
each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored
from lakeloom.operators.joins import broadcast_if_small

_SPACE = r"[\x20\x09-\x0D]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: str | Column) -> dict[str, Column]:
    """Conditions under which a text is too short, repetitive, shouting or full of symbols."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, _CAPITALS, ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


@dataclass(frozen=True)
class Node:
    """A set of documents: the totals of their tallies, and those that pass and fail the filter of this level."""

    totals: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """A decision diagram over failure masks; equal branches are one node."""

    def __init__(self, masks: Mapping[int, tuple[int, ...]], levels: int) -> None:
        self.nodes: dict[tuple, Node] = {}
        none = (0,) * len(next(iter(masks.values())))
        row = [Node(masks.get(mask, none)) for mask in range(1 << levels)]
        while len(row) > 1:  # bit 0 of a mask is the first level, so join the halves
            half = len(row) // 2
            row = [self._node(passed, failed) for passed, failed in zip(row[:half], row[half:], strict=True)]
        self.root = row[0]

    def _node(self, passed: Node, failed: Node) -> Node:
        key = (id(passed), id(failed))
        if key not in self.nodes:
            self.nodes[key] = Node(tuple(a + b for a, b in zip(passed.totals, failed.totals, strict=True)), passed, failed)
        return self.nodes[key]

    def swap(self, level: int) -> None:
        """Exchanges the filters of ``level`` and the level below it."""
        done: dict[int, Node] = {}

        def below(node: Node, depth: int) -> Node:
            if id(node) not in done:
                yes, no = node.passed, node.failed
                if depth:
                    done[id(node)] = self._node(below(yes, depth - 1), below(no, depth - 1))
                else:
                    done[id(node)] = self._node(self._node(yes.passed, no.passed), self._node(yes.failed, no.failed))
            return done[id(node)]

        self.root = below(self.root, level)

    def path(self) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
        """For each level, the totals of the documents kept and of those removed there, all levels above being passed."""
        node = self.root
        while node.passed:
            yield node.passed.totals, node.failed.totals
            node = node.passed


def orders(count: int) -> Iterator[int]:
    """Neighbouring places to swap, one after another, to go through all orders of ``count`` things."""
    if count < 2:
        return
    down = True
    for inner in [*orders(count - 1), None]:  # the last thing runs through the others between two of their swaps
        yield from range(count - 2, -1, -1) if down else range(count - 1)
        if inner is not None:
            yield inner + down
        down = not down


def audit_part(masks: Mapping[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique fails, shapley, further tallies removed...) for every order of ``filters``."""
    diagram, order = Diagram(masks, len(filters)), list(filters)
    seen = [("".join(order), list(diagram.path()))]
    for place in orders(len(filters)):
        diagram.swap(place)
        order[place : place + 2] = order[place + 1], order[place]
        seen.append(("".join(order), list(diagram.path())))
    failing = {name[0]: path[0][1][0] for name, path in seen}  # all that fail a filter meet it when it comes first,
    alone = {name[-1]: path[-1][1][0] for name, path in seen}  # and those that fail nothing else when it comes last
    shared = dict.fromkeys(filters, 0)
    for name, path in seen:
        for letter, (_, removed) in zip(name, path, strict=True):
            shared[letter] += removed[0]
    return [
        (name, step, kept[0], removed[0], failing[letter] - removed[0], alone[letter], shared[letter], *removed[1:])
        for name, path in seen
        for step, (letter, (kept, removed)) in enumerate(zip(name, path, strict=True), 1)
    ]


def repeats_earlier(docs: DataFrame, id_column: str, digest: str) -> DataFrame:
    """``docs`` with ``repeats``: whether a smaller id has the same ``digest``."""
    first = docs.groupBy(digest).agg(F.min(id_column).alias("_first"), F.max(id_column).alias("_last")).where("_first < _last")
    joined = docs.join(broadcast_if_small(first.drop("_last")), digest, "left")
    return joined.withColumn("repeats", F.coalesce(F.col(id_column) > F.col("_first"), F.lit(False))).drop("_first")


def audit_filters(
    docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", part_column: str = "source",
    tallies: Mapping[str, str] | None = None,
) -> DataFrame:
    """What five filters remove from each part of ``docs``, for every order and step.

    The filters are those of ``text_failures`` and E, the text of a smaller id.
    ``tallies`` names conditions on ``labels``; removed documents that meet them are
    counted as ``<name>_lost``.

    Columns: ``part``, ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant``
    (fails this filter but is gone already), ``unique_fails`` (fails no other),
    the tallies, and ``shapley`` (removed by this filter, summed over all orders).

    * A null text counts as empty, a null part as the part named "".
    * A row without an id repeats nothing.  Rows that share an id each count.
    * A document with several labels meets a condition if one of them does; labels
      without documents are ignored.
    * An empty table gives an empty result; other columns are not read.
    """
    tallies = tallies or {"good": "quality = 1", "toxic": "toxic = 1"}
    failures = text_failures(text_column)
    digest = F.unhex(F.sha2(F.coalesce(text_column, F.lit("")), 256))
    narrow = docs.select(
        F.col(id_column).alias("id"), F.coalesce(part_column, F.lit("")).alias("part"), digest.alias("digest"),
        sum((fails.cast("int") * (1 << bit) for bit, fails in enumerate(failures.values())), F.lit(0)).alias("mask"),
    )
    flagged = repeats_earlier(stored(narrow, "failures"), "id", "digest")
    marks = labels.groupBy(F.col(id_column).alias("id")).agg(*[F.max(F.expr(condition)).alias(name) for name, condition in tallies.items()])
    marked = flagged.join(broadcast_if_small(marks), "id", "left")
    mask = F.col("mask") + F.col("repeats").cast("int") * (1 << len(failures))
    counted = marked.groupBy("part", mask.alias("mask")).agg(F.count(F.lit(1)).alias("documents"), *[F.count_if(name).alias(name) for name in tallies])

    names, filters = ["documents", *tallies], "".join(failures) + "E"
    lost = [f"{name}_lost" for name in tallies]
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley", *lost]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        masks = {int(mask): tuple(map(int, values)) for mask, *values in rows[["mask", *names]].itertuples(index=False)}
        steps = pd.DataFrame(audit_part(masks, filters), columns=columns)
        return steps.assign(part=rows["part"].iloc[0])[["part", *columns]]

    kind = "part string, filter_order string, step int, " + ", ".join(f"{name} bigint" for name in columns[2:])
    audited = counted.groupBy("part").applyInPandas(audit, kind)
    return audited.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley")

"""Mixes overlapping sources to target weights by min-cost flow.

Documents are summed by the set of sources that they belong to. Words flow from
these sets to the sources' quotas; what a set gives beyond its size repeats
documents and costs more with every repetition, so the flow repeats as little as
the quotas allow. Within a set, seeded hashes choose whole documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistats.llm.columns import unused
from epistats.session import shared_folder

Source = str | None


def n_words(text: Column | str) -> Column:
    """Runs of anything but ASCII blanks; NULL has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Mapping[Source, int], weights: Mapping[Source, float], total: float, most: float) -> dict[Source, float]:
    """``total`` shared by weight; no source gets over ``most`` times its size, what is over is shared among the others."""
    out: dict[Source, float] = {}
    free = set(sizes)
    while free:
        rest, weight = total - sum(out.values()), sum(weights[s] for s in free)
        full = {s for s in free if rest * weights[s] / weight > most * sizes[s]}
        if not full:
            return out | {s: rest * weights[s] / weight for s in free}
        out |= {s: float(most * sizes[s]) for s in full}
        free -= full
    return out


def in_turn(*weights: float):
    """Weights for sources in order: the first, the second, ..., then from the first again."""
    return lambda order: [weights[i % len(weights)] for i in range(len(order))]


def route(capacity: Mapping[frozenset[Source], int], quotas: Mapping[Source, int], most: int) -> dict[frozenset[Source], dict[Source, int]]:
    """Words that each set of sources gives to each of its sources, with as few repetitions as possible.

    The only costs are on the way into a set: nothing for its size once, more
    for each repetition. The cheapest way for more flow is therefore any way
    from a set with room in the current repetition to a quota with room, over
    sets that can give to another source instead.
    """
    flow = {p: dict.fromkeys(p, 0) for p in capacity}
    need = dict(quotas)
    sharing: dict[Source, list[frozenset[Source]]] = {}
    for p in capacity:
        for s in p:
            sharing.setdefault(s, []).append(p)
    for _ in range(most):
        for start, room in capacity.items():
            while room > 0:
                # how each source was come to: (a set that can give to it, the source that the set gives less to instead)
                came: dict[Source, tuple[frozenset[Source], Source | None]] = {s: (start, None) for s in start}
                queue = deque(start)
                while queue and need[queue[0]] <= 0:
                    s = queue.popleft()
                    for p in sharing[s]:
                        for other in p if flow[p][s] > 0 else ():
                            if other not in came:
                                came[other] = (p, s)
                                queue.append(other)
                if not queue:
                    break
                way = [(queue[0], *came[queue[0]])]
                while way[-1][2] is not None:
                    way.append((way[-1][2], *came[way[-1][2]]))
                amount = min([room, need[queue[0]], *(flow[p][less] for _, p, less in way[:-1])])
                for s, p, less in way:
                    flow[p][s] += amount
                    if (s, p, less) != way[-1]:
                        flow[p][less] -= amount
                need[queue[0]] -= amount
                room -= amount
    return flow


def _sources(column: Column) -> Column:
    """A set of sources as a string that tells sets apart; NULL is a source like any other."""
    return F.to_json(F.struct(F.array_sort(F.array_distinct(column)).alias("s")), {"ignoreNullFields": "false"})


def mix(docs: DataFrame, weights, share: float = 1.5, most: int = 2, seed: int = 0, id: str = "doc_id", sources: Column | str = "sources", size: Column | None = None, text: str = "text") -> tuple[DataFrame, dict[Source, tuple[int, float]]]:
    """``docs`` with two more columns at the end, _size and _copies (how often the mix takes the document), and each source's (size, target).

    ``sources`` is the array of sources that a document belongs to; ``weights``
    gets their list (by code point, NULL last) and returns their weights. The
    mix has ``share`` times all words, at most ``most`` times a document.
    ``size`` is the number of words unless given. A document counts in full for
    each of its sources' sizes, but its words go to one quota only. NULL and
    empty lists are no source, and such documents are never taken.

    Only totals reach the driver: one row for each set of sources that occurs.
    Documents are chosen in the order of a hash of id and text, up to where
    their words come nearest to the flow; the same seed chooses the same ones.
    Empty texts have size 0 and go with their neighbours by hash. Rows that
    are alike are taken together. If ``docs`` has a column of a new one's name,
    the new ones begin with more underscores.
    """
    sources = F.col(sources) if isinstance(sources, str) else sources
    sources = F.coalesce(sources, F.array().cast("array<string>"))
    shared_folder(docs.sparkSession)
    size_name, copies_name, set_name, hash_name = unused(docs.columns, "size", "copies", "set", "hash")
    own = {"_set": _sources(sources), "_hash": F.xxhash64(F.lit(seed), F.col(id), F.col(text)), "_size": n_words(text) if size is None else size}
    sized = docs.select(*(c.alias(name) for name, c in own.items()))
    sized = sized.groupBy("_set", "_hash").agg(F.sum("_size").alias("size")).checkpoint()
    members = F.from_json("_set", "s array<string>")["s"]
    sets = {r["_set"]: (frozenset(r["members"]), r["size"]) for r in sized.groupBy("_set").agg(F.sum("size").alias("size")).withColumn("members", members).collect()}
    sizes: dict[Source, int] = {}
    for belongs, words in sets.values():
        for s in belongs:
            sizes[s] = sizes.get(s, 0) + words
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    aims = targets(sizes, dict(zip(order, weights(order))), share * sum(words for _, words in sets.values()), most)
    flow = route(dict(sets.values()), {s: round(t) for s, t in aims.items()}, most)
    taken = {name: sum(flow[belongs].values()) for name, (belongs, _) in sets.items()}
    rounds = {name: divmod(taken[name], words) if words else (0, 0) for name, (_, words) in sets.items()}
    cuts = _cuts(sized, {name: rest for name, (_, rest) in rounds.items() if rest})
    plan = [(name, whole, cuts.get(name)) for name, (whole, _) in rounds.items()]
    of, whole, cut = unused(docs.columns, "of", "whole", "cut")
    plan = docs.sparkSession.createDataFrame(plan, f"{of} string, {whole} int, {cut} long")
    copies = F.col(whole) + F.when(F.col(hash_name) <= F.col(cut), 1).otherwise(0)
    mixed = docs.withColumns(dict(zip((set_name, hash_name, size_name), own.values())))
    mixed = mixed.join(F.broadcast(plan), F.col(set_name) == F.col(of)).withColumn(copies_name, copies)
    return mixed.drop(set_name, hash_name, of, whole, cut), {s: (sizes[s], aims[s]) for s in order}


def _cuts(sized: DataFrame, words: Mapping[str, int]) -> dict[str, int]:
    """For each set the hash up to which its documents come nearest to that many words.

    Sums over 65,536 ranges of hashes find the range with the cut; only its documents are then gone through one by one.
    """
    spark = sized.sparkSession
    if not words:
        return {}
    sized = sized.join(F.broadcast(spark.createDataFrame(list(words.items()), "_set string, _words long")), "_set").withColumn("_range", F.shiftright("_hash", 48))
    in_order = Window.partitionBy("_set").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sized.groupBy("_set", "_range", "_words").agg(F.sum("size").alias("_size")).withColumn("_before", F.coalesce(F.sum("_size").over(in_order), F.lit(0)))
    ranges = ranges.where("_before < _words and _before + _size >= _words").select("_set", "_range", "_before")
    inside = sized.join(F.broadcast(ranges), ["_set", "_range"])
    through = F.col("_before") + F.sum("size").over(Window.partitionBy("_set").orderBy("_hash").rowsBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("_off", through - F.col("_words"))
    # before the range's first document, or after any one of it
    first = inside.groupBy("_set").agg(F.min("_hash").alias("first"), F.min(F.struct(F.abs("_off").alias("off"), "_hash")).alias("best"), F.first(F.col("_words") - F.col("_before")).alias("short"))
    return {r["_set"]: r["first"] - 1 if r["short"] < r["best"]["off"] else r["best"]["_hash"] for r in first.collect()}


def repeated(mixed: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The mix itself: ``columns`` of each document of ``mix`` as often as it is taken."""
    copies, (copy,) = F.col(mixed.columns[-1]), unused(mixed.columns, "copy")
    return mixed.where(copies > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*columns)

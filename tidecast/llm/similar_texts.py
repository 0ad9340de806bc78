"""Groups of texts whose sets of word shingles are nearly equal, by exact Jaccard similarity.

Similar sets are put into groups. A group keeps the union of its members' shingles as one sorted matrix of shingles
by members. A query set that shares too few shingles with the union shares too few with every member, so the
group is not opened; otherwise the matrix gives the exact overlap with all members at once.

* Texts with equal sets count as one set. Each set sends the smallest of its shingle hashes to a count. Similar sets
  must share a known part of these with each other, so a set that shares fewer with all others together is done.
* The sets left over are sorted so that similar ones mostly stand together, and groups of neighbours are joined.
  This is done in two different orders, and links most copies at a cost that grows with the number of sets. Where many
  sets stand at one place in an order, all of them are also compared with the one that is most like the others.
* Sets then query the groups that hold sets of larger classes, if they share enough of their rarest shingles with the
  group as a whole. Shingles that no other class has limit how large a similar set can be, so versions of a text that
  differ too much from each other do not query each other's groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.llm.common_keys import join_by_key
from tidecast.llm.components import connected_components
from tidecast.session import cut_lineage, scratch_path

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Limits of a group; a larger set is a group of its own.
GROUP_SETS = 256
GROUP_SHINGLES = 1 << 19
# Queries that one task puts to one group, about.
GROUP_QUERIES = 20_000
# Shingles in more than one in so many sets are common. There are at most so many times the mean set size of them.
COMMON_PART = 1000
# Sets with the same smallest hash, of which one is compared with all others.
CROWD_SETS = 16
# Each reverses some bits of a hash, which gives the hashes another order.
_ORDERS = (0, 0x5BD1E995A3C59AC3)


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different shingles of a text in UTF-8; of all its words if they are fewer than ``size``."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = [digest(b" ".join(words[i:i + size])) for i in range(max(1, len(words) - size + 1))]
    return np.unique(np.array(hashes, dtype=np.uint64))


def _set_key(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _missing(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles a similar set can lack."""
    return n * (100 - percent) // 100


def _surplus(n: int, percent: int) -> int:
    """How many more shingles than can be missing a set shows; a similar set must have at least so many of those shown."""
    return _missing(n, percent) // 2 + 1


class ShingleGroup:
    """The union of some sets' shingles, and which members hold each."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.starts = np.unique(shingles[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(shingles))

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the members that share ``percent`` of all their and the query's shingles."""
        at = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        at = at[self.union[at] == query]
        if 100 * len(at) < percent * len(query):
            return np.zeros(0, dtype=np.int64)
        sizes = self.ends[at] - self.starts[at]
        first = np.cumsum(sizes) - sizes
        holders = self.members[np.repeat(self.starts[at] - first, sizes) + np.arange(sizes.sum())]
        common = np.bincount(holders, minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (len(query) + self.sizes - common))


def _links(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all members of a group that similar pairs connect; never more than there are members."""
    group, label, links = ShingleGroup(sets), np.arange(len(sets)), []
    for shingles in sets:
        met = np.unique(label[group.similar(shingles, percent)])
        if len(met) > 1:
            links += [(keys[met[0]], keys[other]) for other in met[1:]]
            label[np.isin(label, met)] = met[0]
    return links


def _unpacked(batch: pa.RecordBatch, name: str = "shingles") -> list[np.ndarray]:
    return [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in batch.column(name)]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray], list[int]]]:
    """Cut sorted rows of ``key``, ``shingles`` and ``class`` into groups."""
    keys, sets, classes, held = [], [], [], 0
    for batch in batches:
        for key, shingles, of in zip(batch.column("key").to_pylist(), _unpacked(batch), batch.column("class").to_pylist()):
            if keys and (len(keys) == GROUP_SETS or held + len(shingles) > GROUP_SHINGLES):
                yield keys, sets, classes
                keys, sets, classes, held = [], [], [], 0
            keys.append(key)
            sets.append(shingles)
            classes.append(of)
            held += len(shingles)
    if keys:
        yield keys, sets, classes


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _describe(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """``id``, ``text_key``, ``n``, ``key`` and ``probe``, the smallest shingle hashes, of each text; no key without words."""

    @F.arrow_udf("n long, key long, probe binary")
    def described(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            s = shingle_set(text.as_py(), size)
            probe = s[:_missing(len(s), percent) + _surplus(len(s), percent)]
            rows.append({"n": len(s), "key": _set_key(s) if len(s) else None, "probe": probe.tobytes()})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("key", pa.int64()), ("probe", pa.binary())]))

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), described(text).alias("set"))
    return _written(rows.select("id", "text_key", "set.*"), "described-texts")


def _shared_hashes(described: DataFrame) -> DataFrame:
    """``key`` and ``n_shared``: how many of its probe hashes other sets have too, never too few."""

    def once_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hashes that sets of one batch share are counted here. One row of each goes on, with -1 as it needs no answer.
        for batch in batches:
            keys, first = np.unique(batch.column("key").to_numpy(), return_index=True)
            probes = _unpacked(batch.take(pa.array(first)), "probe")
            hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *probes]).view(np.int64)
            owners = np.repeat(np.arange(len(keys)), [len(p) for p in probes])
            different, at, where, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            shared = np.bincount(owners, weights=n[where] > 1, minlength=len(keys)).astype(np.int64)
            columns = [(different, keys), (keys[owners[at]], keys), (np.where(n > 1, -1, 0), shared)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["hash", "key", "n"])

    rows = described.select("key", "probe").filter("key is not null").mapInArrow(once_per_batch, "hash long, key long, n long")
    asked = F.when(F.col("n") <= 0, F.col("key"))
    same = Window.partitionBy("hash")
    met = rows.select("key", "n", (F.min(asked).over(same) < F.max(asked).over(same)).alias("met"))
    n_shared = F.when(F.col("n") > 0, F.col("n")).when((F.col("n") == 0) & F.col("met"), 1).otherwise(0)
    return met.groupBy("key").agg(F.sum(n_shared).alias("n_shared"))


def _possible_sets(docs: DataFrame, described: DataFrame, text_col: str, size: int, percent: int) -> DataFrame:
    """``key``, ``shingles``, ``marks`` and ``shared`` of the sets that share enough shingles with others to be similar to one.

    ``shared`` is greater for sets that have more in common with others, for their size.
    """
    smallest = F.ceil(F.col("n") * percent / 100)
    needed = F.floor(F.floor(smallest * (100 - percent) / 100) / 2) + 1
    sets = described.filter("key is not null").groupBy("key").agg(
        F.first("n").alias("n"), F.min("text_key").alias("text_key"), F.count("*").alias("n_texts"))
    wanted = sets.join(_shared_hashes(described), "key").filter(F.col("n_shared") >= needed)
    shared = F.max(F.col("n_shared") / F.col("n")).alias("shared")
    wanted = cut_lineage(wanted.groupBy("text_key").agg(F.max("n_texts").alias("n_texts"), shared))

    @F.arrow_udf("key long, shingles binary, marks array<long>")
    def unpacked(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            s = shingle_set(text.as_py(), size)
            marks = [int((s ^ np.uint64(order)).min() >> np.uint64(1)) for order in _ORDERS]
            rows.append({"key": _set_key(s), "shingles": s.tobytes(), "marks": marks})
        return pa.array(rows, pa.struct([("key", pa.int64()), ("shingles", pa.binary()), ("marks", pa.list_(pa.int64()))]))

    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    texts = join_by_key(texts, wanted, "text_key", "n_texts").dropDuplicates(["text_key"])
    return _written(texts.select(unpacked("text").alias("set"), "shared").select("set.*", "shared"), "shingle-sets")


def _links_of_neighbours(sets: DataFrame, order: int, percent: int) -> DataFrame:
    """Links among sets that stand together when sorted by one of their marks."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members, _ in _neighbours(batches):
            links = np.array(_links(keys, members, percent), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    rows = sets.select("key", "shingles", F.lit(0).alias("class"), F.col("marks")[order].alias("mark"))
    return rows.repartitionByRange("mark", "key").sortWithinPartitions("mark", "key").mapInArrow(linked, "a long, b long")


def _links_in_crowds(sets: DataFrame, order: int, percent: int) -> DataFrame:
    """Links of sets to the one among all sets with the same mark that shares most with others, where there are many."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(_unpacked(batch), _unpacked(batch, "middle_shingles"))
            common = [(len(np.intersect1d(s, m, assume_unique=True)), len(s) + len(m)) for s, m in pairs]
            near = batch.filter(pa.array([100 * n >= percent * (both - n) for n, both in common], pa.bool_()))
            yield pa.RecordBatch.from_arrays([near.column("middle"), near.column("key")], ["a", "b"])

    marked = sets.select("key", "shingles", "shared", F.col("marks")[order].alias("mark"))
    crowds = marked.groupBy("mark").agg(F.max_by("key", F.struct("shared", "key")).alias("middle"), F.count("*").alias("n"))
    middles = sets.select(F.col("key").alias("middle"), F.col("shingles").alias("middle_shingles"))
    crowds = cut_lineage(crowds.filter(F.col("n") >= CROWD_SETS).join(middles, "middle"))
    pairs = join_by_key(marked.select("mark", "key", "shingles"), crowds, "mark", "n", few=2 * COMMON_PART).filter("key != middle")
    return pairs.select("key", "shingles", "middle", "middle_shingles").mapInArrow(linked, "a long, b long")


def _rare_shingles(members: DataFrame, percent: int) -> DataFrame:
    """``hash``, ``place``, ``size``, ``needed``, ``key``, ``class``, ``group``: each set's rarest shingles, in one order for all.

    A similar set has at least ``needed`` of them among its own rarest. ``size`` is that of the whole set.
    """

    def all_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in _unpacked(batch):
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64))], ["hash"])

    share = members.count() / COMMON_PART
    common = members.select("shingles").mapInArrow(all_of, "hash long").groupBy("hash").count().filter(F.col("count") > share).toArrow()
    hashes, counts = common.column("hash").to_numpy().view(np.uint64), common.column("count").to_numpy()
    order = np.argsort(hashes)
    hashes, counts = np.append(hashes[order], np.uint64(0)), np.append(counts[order], 0)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, needed, sizes = [], [], []
            for s in _unpacked(batch):
                at = np.searchsorted(hashes[:-1], s)
                seen = np.where(hashes[at] == s, counts[at], 0)
                chosen.append(s[np.lexsort((s, seen))][:_missing(len(s), percent) + _surplus(len(s), percent)])
                needed.append(_surplus(-(-len(s) * percent // 100), percent))
                sizes.append(len(s))
            of = pa.array(np.repeat(np.arange(len(chosen)), [len(c) for c in chosen]))
            hashed = np.concatenate([np.zeros(0, dtype=np.uint64), *chosen]).view(np.int64)
            places = np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(1, len(c) + 1) for c in chosen]])
            columns = [pa.array(hashed), pa.array(places), *[pa.array(c, pa.int64()).take(of) for c in (sizes, needed)]]
            columns += [batch.column(c).take(of) for c in ("key", "class", "group")]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "place", "size", "needed", "key", "class", "group"])

    return members.mapInArrow(rare, "hash long, place long, size long, needed long, key long, class string, group long")


def _sets_to_compare(rare: DataFrame, percent: int) -> DataFrame:
    """The rows of ``_rare_shingles`` that other classes have too, with ``most``, the largest size of a similar set.

    The first ``needed`` shingles shared with a similar set are among those shared with any. What comes before them and is
    not shared is missing from it, and the more is missing, the smaller it must be. Sets that no size suits are left out.
    """
    held = rare.groupBy("hash").agg(F.min("class").alias("smallest"), F.max("class").alias("top"), F.count("*").alias("n"))
    asked = cut_lineage(held.filter("smallest < top").select("hash", "n"))
    of = ["key", "class", "group", "size", "needed"]
    met = join_by_key(rare, asked, "hash", "n").groupBy(*of).agg(F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("met"))
    most = F.expr(f"({100 + percent} * (size + needed - met[int(needed) - 1].place)) div {percent} - size")
    open_sets = met.filter("size(met) >= needed").withColumn("most", most).filter(F.col("most") * 100 >= F.col("size") * percent)
    return open_sets.select(*of, "most", F.explode("met.hash").alias("hash"))


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Sets with their ``class`` of linked sets, and their ``group`` of neighbours, named by its first member.

    The name of a class starts with its size, so that larger classes come later in order.
    """

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, members, classes in _neighbours(batches):
            columns = [pa.array(keys, pa.int64()), pa.array(classes, pa.string()), pa.array([keys[0]] * len(keys), pa.int64())]
            shingles = pa.array([m.tobytes() for m in members], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, shingles], ["key", "class", "group", "shingles"])

    classes = cut_lineage(connected_components(links))
    sizes = cut_lineage(classes.groupBy("component").agg(F.count("*").alias("n"), F.count("*").alias("size")))
    classes = join_by_key(classes, sizes, "component", "n")
    name = F.format_string("%018d:%d", F.coalesce("size", F.lit(1)), F.coalesce("component", "key"))
    classed = sets.join(classes, F.col("key") == F.col("node"), "left").select(
        "key", "shingles", F.col("marks")[0].alias("mark"), name.alias("class"))
    rows = classed.repartitionByRange("mark", "key").sortWithinPartitions("mark", "key")
    return _written(rows.mapInArrow(numbered, "key long, class string, group long, shingles binary"), "shingle-groups")


def _questions(members: DataFrame, percent: int) -> DataFrame:
    """``group``, ``key`` and ``own``, the key's class: sets that may be similar to a group's members of larger classes.

    Of two classes only the smaller one asks, so a class with a large part of all sets is never compared with itself.
    """
    rows = cut_lineage(_sets_to_compare(cut_lineage(_rare_shingles(members, percent)), percent))
    limits = [F.max("class").alias("largest"), F.min("size").alias("least_size"), F.max("most").alias("most_size")]
    suits = "own < largest and least_size <= most and most_size >= size"
    asking = rows.select("hash", "needed", "key", F.col("class").alias("own"), "size", "most")
    # Most shingles of sets that suit nobody end here, before any group is looked at.
    held = cut_lineage(rows.groupBy("hash").agg(*limits, F.count("*").alias("n")))
    asking = join_by_key(asking, held, "hash", "n").filter(suits).drop("largest", "least_size", "most_size")
    met = asking.join(rows.groupBy("hash", "group").agg(*limits), "hash").filter(suits)
    met = met.groupBy("group", "key", "own", "needed").agg(F.count("*").alias("n"))
    return met.filter("n >= needed").select("group", "key", "own")


def _links_between_classes(members: DataFrame, percent: int) -> DataFrame:
    """Links that join any two classes with a similar pair of sets."""

    def opened(group: pa.Table, queries: pa.Table) -> pa.Table:
        links = []
        if len(group) and len(queries):
            keys, classes = group.column("key").to_pylist(), np.array(group.column("class").to_pylist())
            matrix = ShingleGroup([s for b in group.to_batches() for s in _unpacked(b)])
            for batch in queries.to_batches():
                for key, own, shingles in zip(batch.column("key").to_pylist(), batch.column("own").to_pylist(), _unpacked(batch)):
                    near = matrix.similar(shingles, percent)
                    # Members of a class are linked already, so one of each other class is enough.
                    of, first = np.unique(classes[near], return_index=True)
                    links += [(keys[i], key) for i in near[first[of != own]]]
        ends = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    questions = cut_lineage(_questions(members, percent))
    parts = questions.groupBy("group").agg((1 + F.floor(F.count("*") / GROUP_QUERIES)).alias("parts"))
    asked = cut_lineage(parts)
    queries = questions.join(asked, "group").join(members.select("key", "shingles"), "key").select(
        "group", F.pmod(F.xxhash64("key"), "parts").alias("part"), "key", "own", F.col("shingles").alias("shingles"))
    groups = members.join(asked, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "key", "class", "shingles")
    return groups.groupBy("group", "part").cogroup(queries.groupBy("group", "part")).applyInArrow(opened, "a long, b long")


def group_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                        min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per input row: ``id``, ``n_shingles``, the size of its set of word shingles, and ``group``.

    Two texts are similar when they share ``min_percent`` (over 50) of all shingles that either has. ``group`` is the
    smallest id that a chain of similar texts leads to. Words are separated by ASCII white space, and A to Z count as
    small letters. A text of fewer than ``shingle_words`` words is one shingle. Null, empty and blank texts have none and
    are similar to nothing, so their group is their own id. Rows with a null id keep their row; a group of such rows
    alone has a null ``group``. Other columns are ignored.
    """
    if not 50 < min_percent <= 100:
        raise ValueError("min_percent must be over 50 and at most 100")
    described = _describe(docs, id_col, text_col, shingle_words, min_percent)
    sets = _possible_sets(docs, described, text_col, shingle_words, min_percent)
    found = [find(sets, order, min_percent) for order in range(len(_ORDERS)) for find in (_links_of_neighbours, _links_in_crowds)]
    links = cut_lineage(reduce(DataFrame.union, found))
    across = cut_lineage(_links_between_classes(_grouped(sets, links), min_percent))
    classes = connected_components(links.union(across))
    keys = described.filter("key is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n_texts"))
    keys = cut_lineage(keys.join(classes, F.col("key") == F.col("node"), "left").select(
        "key", "first", "n_texts", F.coalesce("component", "key").alias("class")))
    firsts = cut_lineage(keys.groupBy("class").agg(F.min("first").alias("group"), F.count("*").alias("n_keys")))
    named = cut_lineage(join_by_key(keys, firsts, "class", "n_keys").select("key", "group", "n_texts"))
    found = join_by_key(described.select("id", "n", "key"), named, "key", "n_texts").select("id", F.col("n").alias("n_shingles"), "group")
    return found.union(described.filter("key is null").select("id", "n", F.col("id").alias("group")))

"""Link documents whose word n-grams overlap, with signature trees.

A document's n-grams form a set.  Equal sets are joined first, by digest.
MinHash bands then gather sets that may be similar into families; enough
bands are taken that a pair at the threshold misses all of them less than
once in a thousand million times.  Instead of bands, sets can also meet by
their rarest n-grams, which misses no pair at all and suits low thresholds,
for which bands would be too many.  Within a family every link is found
exactly: a signature tree holds, per node, the OR of its members' n-gram
bitmaps and the range of their sizes, and a traversal of the tree against
itself skips pairs of nodes whose bitmaps share too few bits for any link.

A family of any size is cut into blocks that fit one task.  Blocks are
linked in two more passes: representatives visit other blocks, and then so
does every document that is still outside the largest component of its
family.  A document visits only blocks where another one has one of its
rarest n-grams, which linked sets always share; so texts that have just a
common passage do not meet again.  The visitors of a block are cut into
parts that fit one task, too.  No pair of texts is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.common import rows_with_ids, rows_without, stored, text_key
from salesflow.llm.graph import connected_components

ROWS_PER_BAND = 6
_MISSED = 1e-9
_LEAF = 16
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``n``-word n-grams of ``text``.

    Letters A-Z count as a-z; words are runs of characters other than ASCII
    white space.  With fewer than ``n`` words the whole sequence is the one
    n-gram; without words the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = _mixed(grams + hashes[k : len(words) - n + 1 + k])
    return np.unique(grams)


class MinHashBands:
    """Keys that two sets share, almost surely, if their Jaccard index is at least ``threshold``."""

    def __init__(self, threshold: float):
        self.bands = math.ceil(math.log(_MISSED) / math.log1p(-(threshold**ROWS_PER_BAND)))
        numbers = np.arange(1, self.bands * ROWS_PER_BAND + 1, dtype=np.uint64)
        self.factors = (_mixed(numbers) | np.uint64(1))[:, None]

    def keys(self, grams: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), 4096):
            np.minimum(least, (self.factors * grams[at : at + 4096]).min(axis=1), out=least)
        rows = least.reshape(self.bands, ROWS_PER_BAND)
        key = np.arange(self.bands, dtype=np.uint64)
        for k in range(ROWS_PER_BAND):
            key = _mixed(key + rows[:, k])
        return key.view(np.int64)


class SignatureTree:
    """Finds which of up to a few thousand sets are linked, directly or through others.

    Only n-grams that occur in two sets or more can be shared; each gets a
    bit of its own, so two bitmaps have as many bits in common as their
    sets have n-grams in common, and no more for nodes above them.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.order = np.argsort(self.sizes, kind="stable")
        grams, times = np.unique(np.concatenate(sets), return_counts=True)
        shared = grams[times > 1]
        self.bits = np.zeros((len(sets), max(1, -(-len(shared) // 64))), np.uint64)
        raw = self.bits.view(np.uint8)
        for i, s in enumerate(sets):
            at = np.searchsorted(shared, s[np.isin(s, shared, assume_unique=True)]) if len(shared) else []
            row = np.zeros(raw.shape[1] * 8, np.uint8)
            row[at] = 1
            raw[i] = np.packbits(row)
        self.nodes: list[tuple[np.ndarray, np.ndarray, int, int, int, int]] = []
        self.root = self._build(0, len(sets))

    def _build(self, start: int, end: int) -> int:
        """Add the node over ``order[start:end]``: members, bitmap, size range, children."""
        members = self.order[start:end]
        left = right = -1
        if end - start > _LEAF:
            left, right = self._build(start, (start + end) // 2), self._build((start + end) // 2, end)
            bitmap = self.nodes[left][1] | self.nodes[right][1]
        else:
            bitmap = np.bitwise_or.reduce(self.bits[members], axis=0)
        low, high = int(self.sizes[members[0]]), int(self.sizes[members[-1]])
        self.nodes.append((members, bitmap, low, high, left, right))
        return len(self.nodes) - 1

    def _possible(self, x: int, y: int) -> bool:
        """Whether a set below x and one below y can overlap enough."""
        _, bits_x, low_x, high_x, *_ = self.nodes[x]
        _, bits_y, low_y, high_y, *_ = self.nodes[y]
        if 100 * min(high_x, high_y) < self.percent * max(low_x, low_y):
            return False
        most = min(int(np.bitwise_count(bits_x & bits_y).sum()), high_x, high_y)
        return (100 + self.percent) * most >= self.percent * (low_x + low_y)

    def connect(self, labels: np.ndarray) -> np.ndarray:
        """``labels`` with those of linked sets merged, each to the smallest."""
        names, label = np.unique(labels, return_inverse=True)
        stack = [(self.root, self.root)]
        while stack:
            x, y = stack.pop()
            in_x, in_y = self.nodes[x][0], self.nodes[y][0]
            one = label[in_x[0]]
            if (label[in_x] == one).all() and (label[in_y] == one).all():
                continue
            if x != y and not self._possible(x, y):
                continue
            (left_x, right_x), (left_y, right_y) = self.nodes[x][4:], self.nodes[y][4:]
            if left_x < 0 and left_y < 0:
                self._link(in_x, in_y, label)
            elif x == y:
                stack += [(left_x, right_x), (left_x, left_x), (right_x, right_x)]
            elif left_y < 0 or (left_x >= 0 and len(in_x) >= len(in_y)):
                stack += [(left_x, y), (right_x, y)]
            else:
                stack += [(x, left_y), (x, right_y)]
        return names[label]

    def _link(self, in_x: np.ndarray, in_y: np.ndarray, label: np.ndarray) -> None:
        both = np.bitwise_count(self.bits[in_x][:, None] & self.bits[in_y][None]).sum(axis=2, dtype=np.int64)
        union = self.sizes[in_x][:, None] + self.sizes[in_y][None] - both
        for i, j in np.argwhere(100 * both >= self.percent * union):
            a, b = label[in_x[i]], label[in_y[j]]
            if a != b:
                label[label == max(a, b)] = min(a, b)


def _fingerprints(docs: DataFrame, n: int, threshold: float | None) -> DataFrame:
    """``doc_id, n_shingles, digest, bands`` of every row; without a ``threshold``, ``bands`` is null."""
    arrow = pa.schema([
        ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))
    ])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = threshold and MinHashBands(threshold)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    grams = ngram_set(text.as_py(), n)
                    found = len(grams) > 0
                    rows.append((
                        doc_id,
                        len(grams),
                        xxhash.xxh3_128_digest(grams.tobytes()) if found else None,
                        hashing.keys(grams) if found and hashing else None,
                    ))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        read, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def _link_blocks(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """Connect the documents that meet in a block.

    ``rows`` has ``family, block, part, doc_id, label, text``; documents meet
    if they agree in the first three.  Returns ``doc_id, label, merged``,
    where ``merged`` is the smallest label that the document's label is
    linked to there.
    """
    arrow = pa.schema([("doc_id", pa.int64()), ("label", pa.int64()), ("merged", pa.int64())])

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(ids: list[int], labels: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            merged = SignatureTree(sets, percent).connect(np.array(labels, np.int64)) if len(ids) > 1 else labels
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, labels, merged)], schema=arrow)

        here, ids, labels, sets = None, [], [], []
        for batch in batches:
            for *place, doc_id, label, text in zip(*batch.columns, strict=True):
                if here != place:
                    if ids:
                        yield linked(ids, labels, sets)
                    here, ids, labels, sets = place, [], [], []
                ids.append(doc_id.as_py())
                labels.append(label.as_py())
                sets.append(ngram_set(text.as_py(), n))
        if ids:
            yield linked(ids, labels, sets)

    place = ["family", "block", "part"]
    dealt = rows.select(*place, "doc_id", "label", "text").repartition(*place)
    return dealt.sortWithinPartitions(*place).mapInArrow(connect, "doc_id long, label long, merged long")


def _common_ngrams(texts: DataFrame, n: int, most: int = 1 << 18) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` n-grams that the most of ``texts`` have, sorted, and how many have each."""
    arrow = pa.schema([("ngram", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(ngram_set(text.as_py(), n).view(np.int64))], schema=arrow)

    times = texts.select("text").mapInArrow(read, "ngram long").groupBy("ngram").agg(F.count(F.lit(1)).alias("times"))
    found = times.filter("times > 1").orderBy(F.desc("times"), "ngram").limit(most).toArrow()
    ngrams = found.column("ngram").to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], found.column("times").to_numpy()[order]


def rarest(grams: np.ndarray, percent: int, common: np.ndarray, times: np.ndarray) -> np.ndarray:
    """So many of the rarest of ``grams`` that linked sets have one of them in common.

    A linked set shares at least ``percent`` % of its n-grams, so the first
    shared one, in any order that all sets follow, comes before the rest of
    those.  ``common`` and ``times`` only make that order a useful one.
    """
    rank = np.zeros(len(grams), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
        rank = np.where(common[at] == grams, times[at], 0)
    return grams[np.lexsort((grams, rank))[: len(grams) + 1 - -(-percent * len(grams) // 100)]]


def _rare_ngrams(texts: DataFrame, sample: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, key`` for the rarest n-grams of ``texts``, as far as ``sample`` tells."""
    common, times = _common_ngrams(sample, n)
    arrow = pa.schema([("doc_id", pa.int64()), ("key", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                found = [rarest(ngram_set(text.as_py(), n), percent, common, times) for text in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(keys) for keys in found])
                keys = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys)], schema=arrow)

    return texts.select("doc_id", "text").mapInArrow(read, "doc_id long, key long")


def _relabelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with each label replaced by the least one it is linked to."""
    merges = links.filter("label != merged").select(F.col("label").alias("a"), F.col("merged").alias("b"))
    found = connected_components(merges).select(F.col("node").alias("label"), "component")
    return members.join(found, "label", "left").withColumn("label", F.coalesce("component", "label")).drop("component")


def _meeting_ngrams(docs: DataFrame, stands: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, key`` for the rarest n-grams of the documents in ``stands``.

    Some 20,000 documents tell which n-grams are common.  That only sets the
    order in which all are compared; linked sets share a key in any order.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = stored(texts.join(stands.select("doc_id"), "doc_id", "left_semi"), "ngram-texts")
    one_in = max(1, texts.count() // 20_000)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(one_in)) == 0)
    return stored(_rare_ngrams(texts, sample, n, percent), "ngram-keys")


def link_similar(
    docs: DataFrame, n: int = 5, percent: int = 80, block_docs: int = 1024, block_ngrams: int = 1 << 21,
    exact: bool = False,
) -> DataFrame:
    """The n-gram set size and the component of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  Two documents are linked when
    their sets have at least ``percent`` % of their union in common; a
    component is named by its smallest ``doc_id``.  A document without words
    has an empty set and is linked with nothing, not even another empty
    one.  A row without ``doc_id`` is measured but not linked.  Rows that
    share a ``doc_id`` get one component.  ``block_docs`` and
    ``block_ngrams`` bound what one task compares at a time.

    With ``exact``, documents meet by their rarest n-grams instead of MinHash
    bands.  No pair is missed then, at any threshold; texts that have just a
    rare phrase in common are compared, too, which costs more time.

    Columns: ``doc_id, n_shingles, component_id``.
    """
    prints = stored(_fingerprints(docs, n, None if exact else percent / 100), "ngram-sets")
    usable = prints.filter("doc_id is not null and n_shingles > 0")
    # One document stands for all that have the same set.
    firsts = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    stands = usable.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    if exact:
        keys = _meeting_ngrams(docs, stands, n, percent)
    else:
        keys = stands.select("doc_id", F.explode("bands").alias("key"))
    meeting = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).filter("b < last")
    candidates = keys.join(meeting, "key").filter("doc_id > b").select(F.col("doc_id").alias("a"), "b")
    # Copies of one text meet the same few others in many bands.  Tying those
    # others to the least of them leaves one edge per copy.
    met = candidates.groupBy("a").agg(F.collect_set("b").alias("others"))
    least = F.array_min("others")
    edges = met.select(F.explode(F.transform(F.array_append("others", F.col("a")), lambda x: F.struct(
        x.alias("a"), least.alias("b")))).alias("e")).select("e.a", "e.b").filter("a != b").distinct()
    families = connected_components(edges).withColumnRenamed("component", "family")

    # Linked sets differ in size by a factor of at most 100 / percent, so
    # they lie in the same size class or in neighbouring ones.
    size_class = F.floor(F.log(F.col("n_shingles")) / math.log(100 / percent) + 1e-9).cast("int")
    members = families.join(usable.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node").withColumn(
        "size_class", size_class
    )
    amounts = members.groupBy("family").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("ngrams"))
    needed = F.greatest(F.ceil(F.col("docs") / block_docs), F.ceil(F.col("ngrams") / block_ngrams))
    blocks = amounts.select("family", F.col("docs").alias("family_docs"), needed.alias("blocks"))
    spot: Column = F.when(F.col("blocks") == 1, 0).otherwise(
        F.col("size_class") * F.col("blocks") + F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    members = stored(
        members.join(blocks, "family").select(
            "family", "family_docs", "size_class", "n_shingles", "blocks", spot.alias("block"), F.lit(0).cast("long").alias("part"),
            F.col("node").alias("doc_id"), F.col("node").alias("label"),
        ),
        "ngram-families",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = rows_with_ids(texts, "doc_id", members.select("doc_id"))
    texts = stored(texts.join(members, "doc_id").dropDuplicates(["doc_id"]), "ngram-texts")
    within = stored(_link_blocks(texts, n, percent), "ngram-links").select("doc_id", F.col("merged").alias("label"))
    labels = members.drop("label").join(within, "doc_id")
    large = labels.filter("blocks > 1")
    if not large.isEmpty():
        labels = labels.filter("blocks = 1").select("doc_id", "label").unionByName(
            _link_across(stored(large, "ngram-large"), texts, n, percent, needed).select("doc_id", "label")
        )
    components = labels.select(F.col("doc_id").alias("first_id"), F.col("label").alias("component_id"))
    found = firsts.join(components, "first_id", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(found, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.col("component_id"))
        .alias("component_id"),
    )


def _link_across(members: DataFrame, texts: DataFrame, n: int, percent: int, needed: Column) -> DataFrame:
    """Link documents of families that fill several blocks.

    First one document of each component visits the other blocks where it
    may have a link, which unites nearly all of a family; then every
    document outside the largest component does.  Of two linked documents in
    different components one is always outside the largest, so its visit
    finds the link.  ``needed`` is the number of tasks for ``docs`` visitors
    with ``ngrams`` n-grams.
    """
    texts = texts.join(members.select("doc_id"), "doc_id", "left_semi").select("doc_id", "family_docs", "text")
    # A few hundred documents of a family show which n-grams are common in it.
    one_in = F.ceil(F.col("family_docs") / 512)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), one_in) == 0)
    keys = stored(_rare_ngrams(texts, sample, n, percent), "ngram-keys")
    texts = texts.drop("family_docs")
    spots = keys.join(members, "doc_id").groupBy("family", "key", "size_class", "block").agg(F.count(F.lit(1)).alias("n"))
    # A key that only one document has leads nowhere.
    several = spots.groupBy("family", "key").agg(F.sum("n").alias("n")).filter("n > 1").select("family", "key")
    spots = stored(spots.drop("n").join(several, ["family", "key"]), "ngram-blocks")

    def visit(members: DataFrame, visitors: DataFrame) -> DataFrame:
        near = keys.join(visitors, "doc_id").select(
            "family", "key", "doc_id", "label", "n_shingles", F.col("block").alias("home"),
            F.col("size_class").alias("own_class"),
        )
        away = near.join(spots, ["family", "key"]).filter("block != home and abs(size_class - own_class) <= 1")
        away = stored(away.select("family", "block", "doc_id", "label", "n_shingles").distinct(), "ngram-visits")
        amounts = away.groupBy("family", "block").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("ngrams"))
        parts = amounts.select("family", "block", needed.alias("parts"))
        columns = ["family", "block", "part", "doc_id", "label"]
        home = members.drop("part").join(parts, ["family", "block"]).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        away = away.join(parts, ["family", "block"]).withColumn(
            "part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts")))
        rows = home.select(*columns).unionByName(away.select(*columns)).join(texts, "doc_id")
        links = stored(_link_blocks(rows, n, percent), "ngram-links")
        return stored(_relabelled(members, links), "ngram-large")

    groups = members.groupBy("label").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("label")
    members = visit(members, members.filter("doc_id = label").join(groups, "label", "left_semi"))
    counts = members.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("family").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    outside = members.join(largest, "family").filter("label != largest").drop("largest")
    return members if outside.isEmpty() else visit(members, outside)


def _told_apart(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, text, own_id`` with an ``own_id`` for every different text.

    That is the ``doc_id``, but texts that share one or lack one get numbers
    of their own, above all others.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"))
    texts = rows.groupBy("doc_id").agg(F.count_distinct("text_key").alias("n")).filter("n > 1 or doc_id is null").select(F.col("doc_id").alias("shared"))
    texts = stored(texts, "shared-ids")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.col("text").cast("string").alias("text"))
    if texts.isEmpty():
        return plain.withColumn("own_id", F.col("doc_id"))
    shared = rows.join(texts, F.col("doc_id").eqNullSafe(F.col("shared")), "left_semi").distinct()
    above = (rows.agg(F.max("doc_id")).first()[0] or 0) + 1
    shared = stored(shared.select(F.col("doc_id").alias("shared"), F.col("text_key").alias("shared_text"),
                                  (F.monotonically_increasing_id() + above).alias("new_id")), "new-ids")
    same = F.col("doc_id").eqNullSafe(F.col("shared")) & (F.col("text_key") == F.col("shared_text"))
    return plain.join(shared, same, "left").select("doc_id", "text_key", "text", F.coalesce("new_id", "doc_id").alias("own_id"))


def keep_one_of_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each component of similar texts, with all its columns: that with the smallest id.

    Texts that share an id or have none are compared like all others and
    come last in that order.  Repeated rows stay or go together, and all
    rows without words stay.
    """
    told = _told_apart(docs)
    found = link_similar(told.select(F.col("own_id").alias("doc_id"), "text"), n, percent)
    gone = found.filter("doc_id != component_id").select(F.col("doc_id").alias("gone"))
    dropped = told.select("doc_id", "text_key", "own_id").join(gone, F.col("own_id") == F.col("gone"), "left_semi")
    return rows_without(docs, stored(dropped.select("doc_id", "text_key").distinct(), "similar-rows"))

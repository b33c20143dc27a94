"""Near-duplicate documents: a similarity join on sets of word shingles.

Two documents are linked when their sets' Jaccard similarity reaches a threshold. The
join is exact and compares few pairs:

* Shingles are put in one order for all documents, rare ones first. Documents that are
  similar enough must share one of the first few (prefix filter); common phrases come
  last and bring nobody together. First shingles that no other document has among its own
  are left out before any comparison.
* Of documents that meet at a prefix shingle, those too different in size (length
  filter) or meeting too late in their order (positional filter) are dropped.
* Each set has a summary: for each of 256 parts of its shingles, whether their number is
  odd. Summaries that differ in too many parts rule a pair out (suffix filter).
* Long sets differ in most parts even if they are similar. They also have an outline, with
  parts in proportion to their size, which does the same for each distinct pair.
* Pairs are made distinct and verified, once, on the full sets. Tasks make those from the
  texts, which take much less room on their way than the hashes of all shingles.

Documents with equal sets form one class, and only classes are compared. To find groups
it isn't necessary to compare all pairs of a large one: the first passes compare each
class with one hub and then with some at a shingle, the same for most shingles of a group,
and the last one compares all that are left, but only classes not yet in one group. So most
texts of a group are sent once or twice, however large it is. A shingle that
more than ``BLOCK_ENTRIES`` classes have is left out once they are all in one group;
before, they are cut into blocks that are compared in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exchange as ex
from eventide.llm import fingerprints as fp
from eventide.llm.components import connected, partly_connected

_BUCKETS = 2 ** 20
#: A shingle's upper bits, from this one on, say how common it is at most.
_POWER_BIT = 58
_SLICES = 64
#: Parts of a set's summary, a bit each.
_PARTS = 256
_SUMMARY = f"V{_PARTS // 8}"
#: Classes at a shingle that each pass compares the others with, for each range of sizes;
#: the last pass compares all.
_HUBS = (1, 32, None)
BLOCK_ENTRIES = 2 ** 14


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles and the text's number. A text of fewer words is
    one shingle as a whole."""
    flat, offsets = fp.text_bytes(column, lower=True)
    begin, end, first = fp.find_words(flat, offsets, fp.SPACED)
    words, count = fp.word_hashes(flat, begin, end), np.diff(first)
    start, text = fp.window_texts(first, size)
    hashes, texts = [fp.window_hashes(words, size)[start]], [text]
    for few in range(1, size):
        short = np.flatnonzero(count == few)
        if len(short):
            hashes.append(fp.mix(fp.window_hashes(words, few)[first[short]] + np.uint64(few)))
            texts.append(short)
    return np.concatenate(hashes), np.concatenate(texts)


def _sorted_sets(hashes: np.ndarray, texts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text in rising order, and where each text's begin."""
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(total + 1))


def shingle_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, as a power of two for each of a fixed number of buckets
    that all shingles of all documents are counted in."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.uint32)
        for batch in batches:
            hashes, _ = _shingles(batch.column("text"), size)
            counts += np.bincount((hashes % np.uint64(_BUCKETS)).astype(np.int64), minlength=_BUCKETS).astype(np.uint32)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(range(_SLICES), pa.int32()), "counts": [x.tobytes() for x in np.split(counts, _SLICES)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(list(totals), pa.int32()),
            "power": pa.array([np.log2(x + 1).astype(np.uint8).tobytes() for x in totals.values()], pa.binary())})

    rows = docs.select("text").mapInArrow(count, "slice int, counts binary").repartition(
        _SLICES, "slice").mapInArrow(add, "slice int, power binary").collect()
    powers = np.zeros((_SLICES, _BUCKETS // _SLICES), np.uint8)
    for row in rows:
        powers[row["slice"]] = np.frombuffer(row["power"], np.uint8)
    return powers.ravel()


def _shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document its set's size and digest, and its first shingles, rare ones first."""
    powers = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, texts = _shingles(batch.column("text"), size)
            power = powers.value[(hashes % np.uint64(_BUCKETS)).astype(np.int64)].astype(np.uint64)
            ranked, first = _sorted_sets((power << np.uint64(_POWER_BIT)) | (hashes >> np.uint64(6)), texts, batch.num_rows)
            count = np.diff(first)
            mixed = fp.mix(ranked)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
            digest = fp.mix(total[first[1:]] - total[first[:-1]] + count.astype(np.uint64))
            part = (mixed % np.uint64(_PARTS)).astype(np.int64) + np.repeat(np.arange(len(count)), count) * _PARTS
            summary = np.packbits((np.bincount(part, minlength=len(count) * _PARTS) & 1).astype(bool))
            prefix = np.where(count > 0, count - (count * percent + 99) // 100 + 1, 0)
            chosen = ranked[fp.consecutive(first[:-1], prefix)]
            ends = np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32) * 8
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_shingles": count, "digest": digest.view(np.int64),
                "summary": [x.tobytes() for x in summary.reshape(len(count), _PARTS // 8)],
                "outline": _outlines(mixed, count),
                "prefix": pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                                [None, pa.py_buffer(ends), pa.py_buffer(chosen)])})

    return docs.select("doc_id", "text", ex.text_key().alias("text_key")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, digest long, summary binary, outline binary, prefix binary")


def _outlines(mixed: np.ndarray, count: np.ndarray) -> pa.Array:
    """For each set, ``count`` of the ``mixed`` shingles, one bit for each of its parts: whether
    their number is odd. A set has half as many parts as shingles or more, in powers of two,
    and no outline if its summary has as many."""
    parts = np.where(count > 2 * _PARTS, 1 << np.ceil(np.log2(np.maximum(count, 2) / 2)).astype(np.int64), 0)
    own, begin = np.repeat(parts, count), np.repeat(np.cumsum(parts) - parts, count)
    long = own > 0
    part = (mixed[long] % own[long].astype(np.uint64)).astype(np.int64) + begin[long]
    bits = np.packbits((np.bincount(part, minlength=parts.sum()) & 1).astype(bool))
    ends = (np.append(0, np.cumsum(parts)) // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(bits)])


def _unlike(one: bytes, other: bytes) -> int:
    """Shingles that only one of two sets has, at least, by their outlines."""
    sides = [np.frombuffer(side, np.uint8) for side in (one, other)]
    parts = min(map(len, sides))
    if not parts:
        return 0
    # Parts of the longer outline that fall together in the shorter one are added up.
    few, many = (np.bitwise_xor.reduce(side.reshape(-1, parts), axis=0) for side in sides)
    return int(np.bitwise_count(few ^ many).sum(dtype=np.int64))


def _required(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Shared shingles that sets of these sizes need."""
    return -(-(a + b) * percent // (100 + percent))


def _meeting(classes: DataFrame) -> DataFrame:
    """Classes that share one of their first shingles with another, with only those
    shingles as ``prefix`` and the shingles' ``places`` in the order of the set."""
    def first_shingles(batch: pa.RecordBatch) -> list[ex.Part]:
        token, count = _prefixes(batch)
        mixed = fp.mix(token)
        return [(mixed, {"token": (mixed >> np.uint64(32)).astype(np.uint32),
                         "digest": np.repeat(batch.column("digest").to_numpy(), count),
                         "place": fp.consecutive(np.zeros(len(count), np.int64), count).astype(np.int32)})]

    def shared(token, digest, place) -> pa.RecordBatch:
        told = np.flatnonzero(ex.repeated(token))
        return pa.RecordBatch.from_pydict({"digest": digest[told], "place": place[told]})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, count = _prefixes(batch)
            places = batch.column("places")
            kept = places.value_lengths().to_numpy()
            place = places.flatten().to_numpy()
            chosen = token[place + np.repeat(np.cumsum(count) - count, kept)]
            ends = np.append(0, np.cumsum(kept)).astype(np.int32)
            columns = {name: batch.column(name) for name in batch.schema.names}
            for name, values in (("prefix", chosen), ("places", place.astype(np.int32))):
                columns[name] = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                    None, pa.py_buffer(ends * values.dtype.itemsize), pa.py_buffer(values)])
            yield pa.RecordBatch.from_pydict(columns)

    sent = classes.select("digest", "prefix").mapInArrow(
        ex.sends(first_shingles, ex.targets(classes.sparkSession)), "target int, token binary, digest binary, place binary")
    places = ex.exchanged(sent, {"token": "<u4", "digest": "<i8", "place": "<i4"}, shared, "digest long, place int")
    return classes.drop("doc_id", "outline").join(places.groupBy("digest").agg(F.collect_list("place").alias("places")), "digest").mapInArrow(
        keep, "digest long, text_key long, n_shingles long, summary binary, prefix binary, places binary")


def _prefixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of all classes of a batch, and how many each class has."""
    prefix = batch.column("prefix")
    return np.frombuffer(b"".join(prefix.to_pylist()), np.uint64), pa.compute.binary_length(prefix).to_numpy() // 8


def _group_ranges(token: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of entries in order of shingles: where each shingle's begin, and the smallest and
    the largest group among them."""
    first = np.flatnonzero(np.concatenate([np.ones(len(token[:1]), bool), token[1:] != token[:-1]]))
    return first, np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)


def _common_shingles(classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that more than ``BLOCK_ENTRIES`` classes have among their first ones, in
    rising order, and the number of blocks for each: none if all are in one group."""
    most = BLOCK_ENTRIES
    least_power = np.uint64(np.log2(most + 1))

    def count(batch: pa.RecordBatch) -> list[ex.Part]:
        token, per_class = _prefixes(batch)
        group = np.repeat(batch.column("group").to_numpy(), per_class)
        some = np.flatnonzero(token >> np.uint64(_POWER_BIT) >= least_power)
        some = some[np.argsort(token[some], kind="stable")]
        first, low, high = _group_ranges(token[some], group[some], group[some])
        return [(fp.mix(token[some][first]), {"token": token[some][first], "low": low, "high": high,
                                              "entries": np.diff(np.append(first, len(some)))})]

    def add(token, low, high, entries) -> pa.RecordBatch:
        order = np.argsort(token, kind="stable")
        first, low, high = _group_ranges(token[order], low[order], high[order])
        entries = np.add.reduceat(entries[order], first)
        common = entries > most
        return pa.RecordBatch.from_pydict({
            "token": token[order][first][common].view(np.int64),
            "blocks": np.where(low == high, 0, -(-entries // most))[common]})

    sent = classes.select("group", "prefix").mapInArrow(
        ex.sends(count, ex.targets(classes.sparkSession)), "target int, token binary, low binary, high binary, entries binary")
    rows = ex.exchanged(sent, {"token": "<u8", "low": "<i8", "high": "<i8", "entries": "<i8"}, add,
                        "token long, blocks long").collect()
    token = np.array([row["token"] for row in rows], np.int64).view(np.uint64)
    order = np.argsort(token)
    return token[order], np.array([row["blocks"] for row in rows], np.int64)[order]


def _in_blocks(token: np.ndarray, digest: np.ndarray, common: tuple[np.ndarray, np.ndarray],
               hubs: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where entries are compared: their numbers, the shingle or the pair of its blocks, and
    which of two blocks they are from (0 if there is one)."""
    shingles, blocks = common
    at = np.searchsorted(shingles, token)
    found = np.flatnonzero(at < len(shingles))
    found = found[shingles[at[found]] == token[found]]
    rare = np.ones(len(token), bool)
    rare[found] = False
    total = blocks[at[found]]
    # Each pass deals blocks anew, so that its hubs link the blocks of the one before.
    own = (fp.mix(digest[found].view(np.uint64) + np.uint64(hubs or 0)) % np.maximum(total, 1).astype(np.uint64)).astype(np.int64)
    # In the last pass, a block meets itself and every other one.
    times = total if hubs is None else np.minimum(total, 1)
    other = fp.consecutive(np.zeros(len(found), np.int64), times) if hubs is None else np.repeat(own, times)
    found, own = np.repeat(found, times), np.repeat(own, times)
    low, high = np.minimum(own, other).astype(np.uint64), np.maximum(own, other).astype(np.uint64)
    pair = fp.mix(fp.mix(token[found] + low) * np.uint64(31) + high)
    rare = np.flatnonzero(rare)
    return (np.concatenate([rare, found]), np.concatenate([token[rare], pair]),
            np.concatenate([np.zeros(len(rare), np.uint8), np.sign(own - other).astype(np.int8).view(np.uint8)]))


def _candidates(classes: DataFrame, percent: int, hubs: int | None, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Pairs of classes that share a prefix shingle, pass the length and positional
    filters and aren't in one group yet: those with one of ``hubs`` classes, or all."""
    def entries(batch: pa.RecordBatch) -> list[ex.Part]:
        token, count = _prefixes(batch)
        columns = {name: np.repeat(batch.column(name).to_numpy(), count) for name in ("digest", "group")}
        size = np.repeat(batch.column("n_shingles").to_numpy(), count).astype(np.int32)
        summary = np.repeat(np.frombuffer(b"".join(batch.column("summary").to_pylist()), _SUMMARY), count)
        place = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.int32)
        entry, token, block = _in_blocks(token, columns["digest"], common, hubs)
        columns |= {"size": size, "place": place, "summary": summary}
        return [(fp.mix(token), {"token": token, "block": block, **{name: x[entry] for name, x in columns.items()}})]

    def judge(token, block, digest, group, size, place, summary) -> pa.RecordBatch:
        order = np.flatnonzero(ex.repeated(token))
        order = order[np.argsort(token[order], kind="stable")]
        first, low, high = _group_ranges(token[order], group[order], group[order])
        order = order[np.repeat(low != high, np.diff(np.append(first, len(order))))]
        # Sizes of one range are never too different; those of the next one may be similar too.
        span = (np.log(size) / np.log(100 / min(percent, 99))).astype(np.int64)
        order = order[np.lexsort((digest[order], size[order] if hubs is None else span[order], token[order]))]
        token, block, digest, group, size, place, span = (
            x[order] for x in (token, block, digest, group, size, place, span))
        bits = summary[order].view(np.uint64).reshape(len(order), _PARTS // 64)
        pairs = [np.zeros((0, 2), np.int64)]

        def keep(i: np.ndarray, j: np.ndarray) -> None:
            small, large = np.minimum(size[i], size[j]).astype(np.int64), np.maximum(size[i], size[j]).astype(np.int64)
            shared = np.minimum(size[i] - place[i], size[j] - place[j])
            need = _required(small, large, percent)
            good = np.flatnonzero((group[i] != group[j]) & ((block[i] != block[j]) | (block[i] == 0)) & (100 * small >= percent * large) & (shared >= need))
            unlike = np.bitwise_count(bits[i[good]] ^ bits[j[good]]).sum(axis=1, dtype=np.int64)
            good = good[unlike <= (small + large - 2 * need)[good]]
            found = np.sort(np.stack([digest[i[good]], digest[j[good]]], axis=1), axis=1)
            if len(found):
                pairs.append(np.unique(found, axis=0))

        at = np.arange(len(token))
        if hubs is None:
            # Entries of a shingle stand in order of size: look ahead until the sizes differ too much.
            ahead = 1
            while len(at := at[at + ahead < len(token)]):
                at = at[(token[at] == token[at + ahead])
                        & (100 * size[at].astype(np.int64) >= percent * size[at + ahead].astype(np.int64))]
                keep(at, at + ahead)
                ahead += 1
        elif len(at):
            # The first entries of a range are its hubs, and also those of the range before.
            opens = np.flatnonzero(np.append(True, (token[1:] != token[:-1]) | (span[1:] != span[:-1])))
            ends = np.append(opens[1:], len(token))
            own = np.repeat(np.arange(len(opens)), ends - opens)
            for step in (0, 1):
                others = np.minimum(own + step, len(opens) - 1)
                for hub in range(hubs):
                    j = opens[others] + hub
                    fit = np.flatnonzero(j < ends[others])
                    fit = fit[(token[fit] == token[j[fit]]) & (span[fit] + step == span[j[fit]])]
                    keep(fit, j[fit])
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})

    groups = ex.targets(classes.sparkSession)
    sent = classes.select("digest", "group", "n_shingles", "summary", "prefix", "places").mapInArrow(
        ex.sends(entries, groups),
        "target int, token binary, block binary, digest binary, group binary, size binary, place binary, summary binary")
    return ex.exchanged(sent, {"token": "<u8", "block": "u1", "digest": "<i8", "group": "<i8", "size": "<i4",
                               "place": "<i4", "summary": _SUMMARY}, judge, "a long, b long").distinct()


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose outlines leave it open whether they are similar enough."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column("size").to_numpy() + batch.column("other_size").to_numpy()
            outlines = (batch.column(name).to_pylist() for name in ("outline", "other_outline"))
            unlike = np.fromiter(map(_unlike, *outlines), np.int64, batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(unlike <= total - 2 * _required(total, 0, percent)))

    sides = classes.select("digest", "n_shingles", "outline")
    return pairs.join(sides.toDF("a", "size", "outline"), "a").join(sides.toDF("b", "other_size", "other_outline"), "b").mapInArrow(
        keep, "a long, b long")


def _class_texts(asked: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """A text of each of the classes that ``asked`` names."""
    # Written first, so that Spark knows its size: texts are only shuffled if many are asked for.
    wanted = ex.written(classes.join(asked, "digest").select("digest", "text_key"), "asked-classes")
    return docs.select("text", ex.text_key().alias("text_key")).join(wanted, "text_key").dropDuplicates(["text_key"]).select(
        "digest", "text")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = np.concatenate([batch.column(name).to_numpy() for name in ("a", "b")])
            _, first, place = np.unique(digests, return_index=True, return_inverse=True)
            both = pa.chunked_array([batch.column("one"), batch.column("other")]).take(pa.array(first)).combine_chunks()
            hashes, start = _sorted_sets(*_shingles(both, size), len(first))
            good = []
            for one, other in place.reshape(2, -1).T:
                one, other = hashes[start[one]:start[one + 1]], hashes[start[other]:start[other + 1]]
                shared = len(np.intersect1d(one, other, assume_unique=True))
                good.append(shared >= _required(len(one), len(other), percent))
            chosen = pa.array(good, pa.bool_())
            yield pa.RecordBatch.from_pydict({name: batch.column(name).filter(chosen) for name in ("a", "b")})

    return pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b").mapInArrow(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more, directly or through others.

    Takes ``doc_id`` and ``text``; ignores other columns. Words are split at white space
    and compared with A-Z in lower case. Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id of its group. Texts that are
    null or hold no word have no shingles and stand alone, as their own component. A
    null id never names a group that has another.
    """
    ex.prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = ex.written(_shingle_sets(docs, size, percent), "shingle-prefixes")
    classes = ex.written(sets.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"),
        F.first("summary").alias("summary"), F.first("outline").alias("outline"), F.first("prefix").alias("prefix")), "shingle-classes")

    meeting = ex.written(_meeting(classes), "shared-prefixes")
    groups = checked = links = common = texts = None
    for hubs in _HUBS:
        labelled = meeting.withColumn("group", F.col("digest")) if groups is None else meeting.join(
            groups, "digest", "left").withColumn("group", F.coalesce("component", "digest"))
        if common is None or len(common[0]):
            common = _common_shingles(labelled)
        pairs = _candidates(labelled, percent, hubs, common)
        pairs = ex.written(pairs if checked is None else pairs.join(checked, ["a", "b"], "left_anti"), "pairs")
        checked = pairs if checked is None else checked.unionAll(pairs)
        if links is None or not pairs.isEmpty():
            likely = ex.written(_likely(pairs, classes, percent), "likely-pairs")
            asked = likely.select(F.col("a").alias("digest")).unionAll(likely.select(F.col("b").alias("digest"))).distinct()
            new = ex.written(_class_texts(asked if texts is None else asked.join(texts, "digest", "left_anti"),
                                          docs, meeting), "class-texts")
            texts = new if texts is None else texts.unionAll(new)
            # Groups between passes only save comparisons: the last ones need the links of all passes.
            found = ex.written(_verified(likely, texts.join(asked, "digest", "left_semi"), size, percent), "verified-links")
            links = found if links is None else links.unionAll(found)
        elif hubs:
            continue
        known = links if groups is None else links.unionAll(groups.select("digest", "component"))
        groups = (partly_connected if hubs and not len(common[0]) else connected)(known).withColumnRenamed("item", "digest")

    member = classes.select("digest", "doc_id").join(groups, "digest", "left").select(
        "digest", "doc_id", F.coalesce("component", "digest").alias("group"))
    lowest = member.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = member.join(lowest, "group").select("digest", "component_id")
    return sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(
        named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=4, percent=85)

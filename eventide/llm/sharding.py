"""Even shards of a corpus through fixed virtual slots.

Documents are hashed into thousands of slots that never change. What changes is the map
from slots to shards: it is kept as a table of versions, and rebalancing writes a new
version that moves as few slots as it needs. Only the map, whose size is the number of
slots, is ever worked on in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.exchange import prepare
from eventide.session import new_work_dir

SLOTS = 8192
_MAP = "version int, virtual_slot int, shard int, bytes long"


def rebalance(sizes: dict[int, int], owner: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot map until no single move brings the largest and the smallest shard
    closer. Slots of shards that no longer exist go first; the rest stay where they are."""
    owner = {slot: owner.get(slot, slots_home(slot, shards)) for slot in sizes}
    load, held = [0] * shards, [set() for _ in range(shards)]
    homeless = []
    for slot, shard in owner.items():
        if shard < shards:
            load[shard] += sizes[slot]
            held[shard].add(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        owner[slot] = shard
        load[shard] += sizes[slot]
        held[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        put(slot, load.index(min(load)))
    while True:
        low = load.index(min(load))
        for high in sorted(range(shards), key=lambda s: -load[s]):
            gap = load[high] - load[low]
            # The best move takes about half the gap; one of the whole gap or more gains nothing.
            fit = [slot for slot in held[high] if 0 < sizes[slot] < gap]
            if fit:
                slot = min(fit, key=lambda s: (abs(2 * sizes[s] - gap), s))
                held[high].remove(slot)
                load[high] -= sizes[slot]
                put(slot, low)
                break
        else:
            return owner


def slots_home(slot: int, shards: int) -> int:
    """Where a slot that no version names begins."""
    return slot % shards


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's id, size in bytes (UTF-8 text plus 8) and fixed slot. Rows without
    an id, or with the same one, are told apart by their text."""
    text = F.col("text").cast("binary")
    return docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32")).withColumn(
        "virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def edit_map(spark: SparkSession, sizes: DataFrame, shards: int, store: str, version: int) -> DataFrame:
    """Append the next version of the slot map to ``store`` and return it. ``sizes`` has
    ``virtual_slot`` and ``bytes``; ``version`` is the one to edit, 0 where there is none."""
    bytes_of = {row["virtual_slot"]: row["bytes"] for row in sizes.collect()}
    owner = {}
    if version:
        owner = {row["virtual_slot"]: row["shard"] for row in
                 spark.read.schema(_MAP).parquet(store).where(F.col("version") == version).collect()}
    edited = rebalance(bytes_of, owner, shards)
    rows = [(version + 1, slot, shard, bytes_of[slot]) for slot, shard in sorted(edited.items())]
    spark.createDataFrame(rows, _MAP).coalesce(1).write.mode("append").parquet(store)
    return spark.read.schema(_MAP).parquet(store).where(F.col("version") == version + 1)


def assign_shards(docs: DataFrame, shards: int, slots: int = SLOTS, store: str | None = None,
                  version: int = 0) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Takes ``doc_id`` and ``text``; ignores other columns. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``virtual_slot``, ``shard``, ``slot`` (the document's place in its
    shard, from 0 without gaps) and the ``map_version`` used. ``store`` keeps the map's
    versions, by default in a new folder under the checkpoint folder. A null text has no
    bytes. A single document larger than a shard's share makes its shard larger.
    """
    spark = docs.sparkSession
    prepare(spark)
    store = store or new_work_dir(spark, "slot-map")
    placed = with_slots(docs, slots)
    sizes = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    slot_map = edit_map(spark, sizes, shards, store, version)
    # Documents are numbered within their slot, and slots within their shard.
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(sizes.select("virtual_slot", "rows"), "virtual_slot").select(
        "virtual_slot", "shard", F.col("version").alias("map_version"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return placed.withColumn("inside", inside - 1).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("inside")).alias("slot"),
        "map_version")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")

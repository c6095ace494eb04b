"""Groups of near-duplicate documents: SuperMinHash bands, exact verification, union-find.

1. Each text becomes its set of word runs; equal sets are one class from here on, however many
   copies there are.
2. Classes that share a band of their signatures meet in a bucket. Buckets with equal members
   are looked at once.
3. Each bucket compares the full sets of all its members in one matrix product and passes on a
   spanning forest of the true links, never the pairs. Large buckets are split into pairs of
   blocks, so no task holds more than `2 * BLOCK` texts.
4. The forests are joined into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.groups import UnionFind, group_links
from tillroll.llm.hot_keys import join_facts
from tillroll.llm.rows import row_key
from tillroll.llm.store import saved
from tillroll.llm.superminhash import band_keys, signatures
from tillroll.llm.words import mix, pieces, shingle_sets, word_hashes

# 25 bands of 5 places miss one pair in 20,000 at similarity 0.8, fewer above it.
PLACES, BANDS, ROWS = 127, 25, 5
BLOCK = 512
_COLUMNS = 4096


def _set_ids(sets: list[np.ndarray]) -> list[bytes | None]:
    """A 16-byte name for each set, the same for equal sets; none for an empty one."""
    salt = np.uint64(0x5851F42D4C957F2D)
    return [
        np.array([mix(s).sum(dtype=np.uint64), mix(s ^ salt).sum(dtype=np.uint64)]).tobytes() if len(s) else None
        for s in sets
    ]


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in pieces(batch.column(1)):
                sets = shingle_sets(*word_hashes(texts), words)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full, PLACES), BANDS, ROWS).view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_set_ids(sets), pa.binary()),
                        pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return sketch


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    order = np.argsort(column[shared], kind="stable")
    column, owner = column[shared][order], owner[shared][order]
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (low, low + _COLUMNS))
        held = np.zeros((len(sets), _COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    return common


def _linker(words: int, percent: int):
    def link(cell: pa.Table) -> pa.Table:
        names, sets = [], []
        for _, texts in pieces(cell["text"].combine_chunks()):
            sets += shingle_sets(*word_hashes(texts), words)
        wanted = cell["set_id"].to_pylist()
        known: dict[bytes, np.ndarray] = {}
        for want, name, own in zip(wanted, _set_ids(sets), sets):
            if want == name:  # a repeated doc_id can bring another text
                known[name] = own
        names, sets = list(known), list(known.values())
        found = UnionFind(len(sets))
        if len(sets) > 1:
            common, size = _common(sets), np.array([len(s) for s in sets], np.float32)
            near = 100 * common >= percent * (size[:, None] + size - common)
            for x, y in np.argwhere(np.triu(near, 1)).tolist():
                found.join(x, y)
        links = [(names[x], names[r]) for x in range(len(names)) if (r := found.root(x)) != x]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return link


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `words`-word runs overlap by `percent` or more (Jaccard).

    Words are split at ASCII white space, A-Z lower-cased. Reads `doc_id` and `text` only, whatever
    else `docs` holds. Returns one row per input row: `doc_id`, `n_shingles` (size of the set),
    `component_id` (smallest doc_id of the group) and `kept` (the row's id is that one). A text with
    fewer words than a run is one run of them all; a null text, or one without words, has no runs
    and stands alone. Rows that repeat a doc_id are told apart by their texts. An empty table gives
    no rows.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("set_id", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    texts = docs.select("doc_id", "text")
    sketches = saved(texts.mapInArrow(_sketches(words), schema), "sketches")
    classes = saved(
        sketches.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.count("*").alias("n")),
        "classes",
    )

    banded = classes.select("set_id", "doc_id", F.explode("bands").alias("band"))
    members = [F.bit_xor(F.xxhash64("set_id")), F.bit_xor(F.xxhash64(F.lit(7), F.col("set_id")))]
    buckets = banded.groupBy("band").agg(F.count("*").alias("n"), *(m.alias(f"m{i}") for i, m in enumerate(members)))
    buckets = buckets.where("n > 1").groupBy("n", "m0", "m1").agg(F.min("band").alias("band")).select("band", "n")
    blocks = F.when(F.col("n") > 2 * BLOCK, F.ceil(F.col("n") / BLOCK)).otherwise(1)
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    cells = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: other != F.col("own")),
            lambda other: F.least("own", other) * F.col("blocks") + F.greatest("own", other),
        )
    )
    placed = (
        banded.join(buckets, "band")
        .withColumn("blocks", blocks.cast("long"))
        .withColumn("own", own)
        .select("doc_id", "set_id", "band", F.explode(cells).alias("cell"))
    )
    links = (
        placed.join(texts, "doc_id")
        .select("band", "cell", "set_id", "text")
        .groupBy("band", "cell")
        .applyInArrow(_linker(words, percent), "a binary, b binary")
    )

    linked = group_links(links).withColumnRenamed("node", "set_id").join(classes.select("set_id", "doc_id"), "set_id")
    first = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = linked.join(first, "root").select("set_id", "component_id")
    component = F.coalesce("component_id", "own_id")
    components = classes.select("set_id", F.col("doc_id").alias("own_id"), "n").join(linked, "set_id", "left")
    components = saved(components.select("set_id", component.alias("component_id"), "n"), "components")
    # A third of all documents may be copies of one: their component is brought to them.
    placed = join_facts(sketches.select("doc_id", "n_shingles", "set_id"), components, "set_id", "n")
    component = F.coalesce("component_id", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row of each near-duplicate group: that with the smallest doc_id, null last.

    Rows without words are in no group, and all stay.
    """
    key = F.struct(F.isnull("doc_id").alias("no_id"), row_key().alias("row"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), words, percent).where("n_shingles > 0")
    keys = groups.groupBy(F.col("doc_id.row").alias("own_key")).agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    keys = saved(keys.where("not kept or n > 1"), "copies")
    repeated = saved(keys.where("kept").select("own_key"), "repeated")
    same = row_key() == F.col("own_key")
    once = docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(keys, same, "left_anti").unionByName(once)

"""Near-duplicate groups of documents by b-bit MinHash.

1. Each text's set of word shingles gives 252 minima. Two low bits of each
   are packed into 64 bytes; six minima at a time make 42 band keys. Two texts
   with similarity 0.8 share no band with a chance of about 3 in a million.
2. Equal sets count as one document from here on, so copies cost nothing.
3. Within each band bucket, texts whose packed bits agree often enough
   (corrected for chance agreement, five standard errors below the wanted
   similarity) are joined into families.
4. Within each family, full shingle sets confirm the links.

Steps 3 and 4 walk a group breadth first: a text is compared only with texts
not reached yet, and only a spanning tree of links leaves the task. A group of
any size is dealt out in pairs of bounded blocks, so every pair still meets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from clickscope.llm.frames import broadcast_within
from clickscope.llm.shingles import mix, shingle_sets
from clickscope.operators.components import connected_components
from clickscope.session import saved
from clickscope.sources.tables import load_table

BANDS, BAND_ROWS = 42, 6
MINIMA = BANDS * BAND_ROWS
#: Most rows, and most shingles, of one block of a group; a task holds two blocks.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 2_000_000
#: Ids of family members are broadcast up to this many (16 MB); beyond it, texts are shuffled.
BROADCAST_IDS = 1_000_000
#: Shingles hashed at once while taking the minima of one long text.
_STRIDE = 2048

_rng = np.random.Generator(np.random.PCG64(7))
_FACTOR = (_rng.integers(1, 1 << 32, MINIMA, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_FLIP = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)[:, None]
_BAND_FACTOR = _rng.integers(1, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_LOW_OF_PAIR = np.uint64(0x5555555555555555)

_SKETCH = ("id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
           "bands array<bigint>, bits binary")


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    low = shingles.astype(np.uint32)
    out = np.full(MINIMA, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(low), _STRIDE):
        np.minimum(out, ((low[at:at + _STRIDE] ^ _FLIP) * _FACTOR).min(axis=1), out=out)
    return out


def packed_bits(least: np.ndarray) -> bytes:
    """Two bits of each minimum, four to a byte, padded to whole 64-bit words."""
    two = ((least * np.uint32(0x9E3779B1)) >> np.uint32(30)).astype(np.uint8)
    four = np.zeros(-(-len(two) // 32) * 32, dtype=np.uint8)
    four[:len(two)] = two
    four = four.reshape(-1, 4)
    return (four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6).tobytes()


def most_differences(similarity: float) -> int:
    """Differing two-bit values allowed for a pair that may reach the similarity."""
    agree = 0.25 + 0.75 * similarity
    return math.floor(MINIMA * (1 - agree + 5 * math.sqrt(agree * (1 - agree) / MINIMA)))


def _sketch(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1), k):
                if not len(shingles):
                    rows.append((0, 0, 0, [], None))
                    continue
                least = minima(shingles)
                bands = mix((least.reshape(BANDS, BAND_ROWS).astype(np.uint64) * _BAND_FACTOR)
                            .sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                whole = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)])
                rows.append((len(shingles), *whole.view(np.int64).tolist(),
                             bands.view(np.int64), packed_bits(least)))
            n, a, b, bands, bits = zip(*rows, strict=True) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(bits, pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "bands", "bits"])
    return run


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members (grp, blocks, id, ...) dealt out so that any two of a group of that many blocks meet."""
    part = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1),
                        lambda q: F.struct(F.least(part, q).alias("i"), F.greatest(part, q).alias("j")))
    return (members.withColumn("cell", F.explode(cells)).drop("blocks")
            .repartition("grp", "cell").sortWithinPartitions("grp", "cell.i", "cell.j")
            .withColumn("i", F.col("cell.i")).withColumn("j", F.col("cell.j")).drop("cell"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one (grp, i, j) at a time, from batches sorted by them."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = [table.column(c).to_numpy() for c in ("grp", "i", "j")]
        new = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
        edges = [0, *new.tolist()]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(edges[-1])
    if rest is not None:
        yield rest


def _spanning_links(ids: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list, list]:
    """Links that join all texts connected through alike(text, others), one per text reached."""
    left, found = np.arange(len(ids)), ([], [])
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            close = alike(reached.pop(), left)
            new, left = left[close], left[~close]
            reached.extend(new.tolist())
            found[0].extend(ids[new].tolist())
            found[1].extend([ids[root].item()] * len(new))
    return found


def _words(bits: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(bits.to_pylist()), dtype=np.uint64).reshape(len(bits), -1)


def _close_bits(bits: np.ndarray, most: int) -> Callable[[int, np.ndarray], np.ndarray]:
    def alike(one: int, others: np.ndarray) -> np.ndarray:
        x = bits[others] ^ bits[one]
        return np.bitwise_count((x | x >> np.uint64(1)) & _LOW_OF_PAIR).sum(axis=1) <= most
    return alike


def _close_sets(bits: np.ndarray, most: int, sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    has = np.zeros(len(values), dtype=bool)
    near = _close_bits(bits, most)

    def alike(one: int, others: np.ndarray) -> np.ndarray:
        out = near(one, others)
        maybe = others[out]
        if len(maybe):
            own = shingles[starts[one]:starts[one + 1]]
            has[own] = True
            if 4 * len(maybe) > len(sizes):
                shared = np.add.reduceat(has[shingles], starts[:-1], dtype=np.int64)[maybe]
            else:
                shared = np.array([np.count_nonzero(has[shingles[starts[m]:starts[m + 1]]]) for m in maybe])
            has[own] = False
            out[out] = 100 * shared >= percent * (sizes[maybe] + sizes[one] - shared)
        return out
    return alike


def _links(found: tuple[list, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])


def _likely(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for cell in _cells(batches):
            found = _spanning_links(cell.column("id").to_numpy(), _close_bits(_words(cell.column("bits")), most))
            a += found[0]
            b += found[1]
            if len(a) > 50_000:
                yield _links((a, b))
                a, b = [], []
        yield _links((a, b))
    return run


def _confirmed(most: int, percent: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            sets = list(shingle_sets(cell.column("text").combine_chunks(), k))
            yield _links(_spanning_links(cell.column("id").to_numpy(), _close_sets(
                _words(cell.column("bits")), most, sets, percent)))
    return run


def near_duplicates(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of docs.

    Texts are linked when their shared k-word shingles are at least `percent`
    per cent of all their shingles; component_id is the smallest id reachable
    through links, and kept marks that document. A null, empty or blank text
    has no shingles and is linked with nothing. Equal texts are always linked.
    Rows that share an id get the smallest component of their texts. A row without an id gets no
    component and is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketch(k), _SKETCH))
    whole = ["n_shingles", "set_a", "set_b"]
    # Grouped sides are stored before they are joined, so that joins on hot keys can be split.
    sets = saved(sketches.where("n_shingles > 0 and id is not null")
                 .groupBy(*whole).agg(F.min("id").alias("first")))
    copies = sketches.where("id is not null").join(sets, whole).select("id", "first")
    single = saved(sketches.join(sets.withColumnRenamed("first", "id"), ["id", *whole], "left_semi")
                   .dropDuplicates(["id", *whole]))

    most = most_differences(percent / 100)
    bands = single.select("id", F.explode("bands").alias("grp"))
    shared = saved(bands.groupBy("grp").agg(F.count("*").alias("n")).where("n > 1")
                   .select("grp", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")))
    buckets = bands.join(shared, "grp").join(single.select("id", "bits"), "id")
    likely = _in_blocks(buckets).mapInArrow(_likely(most), "a bigint, b bigint")

    families = connected_components(likely).toDF("id", "grp")
    blocks = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    members = saved(families.join(single.select("id", "n_shingles", "bits"), "id"))
    sizes = saved(members.groupBy("grp").agg(F.ceil(blocks).alias("blocks")))
    ids = broadcast_within(members.select("id").distinct(), members.count(), BROADCAST_IDS)
    full = members.drop("n_shingles").join(sizes, "grp").join(texts.join(ids, "id", "left_semi"), "id")
    links = _in_blocks(full).mapInArrow(_confirmed(most, percent, k), "a bigint, b bigint")

    found = connected_components(links).toDF("first", "component")
    reached = (copies.join(found, "first", "left")
               .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component")))
    out = sketches.select("id", "n_shingles").join(reached, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """docs with one document of each near-duplicate group, the one with the smallest id.

    Documents without words or id all stay, and so do repeated rows of a document that stays.
    """
    groups = near_duplicates(docs, k, percent, id_col, text_col)
    dropped = saved(groups.where("not kept").select(id_col).distinct())
    return docs.join(broadcast_within(dropped, dropped.count(), BROADCAST_IDS), id_col, "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at 80 per cent."""
    return near_duplicates(load_table(spark, data_dir, "documents"), k=2)

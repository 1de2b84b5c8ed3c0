"""Similarity join of documents on the word n-grams they share.

Two documents link when the Jaccard similarity of their sets of word n-grams
(shingles) reaches a percentage; the join returns the connected classes of
linked documents. It is exact: hashes only route the work, and every link is
decided on whole shingle sets.

1. Documents with equal shingle sets become one set, so exact copies cost
   nothing further.
2. Sets that can link share at least one of their first shingles in a fixed
   order (the fifth of a set with the smallest hashes, for 80 percent). Sets
   that share one form a block; blocks with equal members are merged. Where sizes
   leave a gap that no link can cross, the sets form separate blocks.
3. In a block, an R-tree over count vectors (``count_tree``) finds the sets whose
   counts allow enough overlap. A block reports a spanning forest of those
   pairs, never the pairs themselves. The bound is sharp, so that sets which are
   merely related do not chain up into families that grow faster than the table.
4. The connected families of these forests hold every possible link. Each family
   is brought together with its shingle sets and every pair that the tree lets
   through is verified, again reporting only a spanning forest. Texts of other
   documents are not shuffled.

Blocks and families of any size are dealt into tiles of bounded size
(``tables.tiles``) in which every two members still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm import count_tree, words
from tickwise.llm.components import connected, merge_labels
from tickwise.llm.tables import arrow_map, as_batch, bounds, grouped, looked_up, stored, tiles, whole_groups

BLOCK_ROWS = 8192
FAMILY_ROWS = 2048
SMALL_BLOCK = 8
CROWD = 1 << 16
SAMPLE = 64
CLASS_BIT = 56  # a set's id starts with its size class, so ids sort by size
CLASSES_APART = 2


def _size_classes(percent: int) -> np.ndarray:
    """Where the size classes of sets start. Sets that can link are at most ``CLASSES_APART`` classes apart."""
    starts = [1]
    while len(starts) < 127:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * math.sqrt(100 / percent))))
    return np.array(starts)


def _sets(batch: pa.RecordBatch, n: int, classes: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: rows, start of each row's shingles (and the end), shingles, sizes and set ids."""
    for texts in words.slices(batch.column("text")):
        count = len(texts.starts) - 1
        doc, hashes = words.shingle_sets(words.words(texts, table=words.LOWER), count, n)
        at = np.searchsorted(doc, np.arange(count + 1))
        total = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(hashes), dtype=np.uint64)])
        sizes = np.diff(at)
        ids = words.mix(total[at[1:]] - total[at[:-1]] + sizes.astype(np.uint64)) >> np.uint64(64 - CLASS_BIT)
        yield texts.rows, at, hashes, sizes, ids.view(np.int64) + (np.searchsorted(classes, sizes, "right") << CLASS_BIT)


def _profiles(n: int, percent: int):
    classes = _size_classes(percent)

    def profile(batch: pa.RecordBatch) -> Iterator[dict]:
        seen: set[int] = set()
        for rows, at, hashes, sizes, ids in _sets(batch, n, classes):
            keys, points = [], []
            for i, (set_id, size) in enumerate(zip(ids.tolist(), sizes.tolist())):
                if not size or set_id in seen:
                    keys.append(None)
                    points.append(None)
                    continue
                seen.add(set_id)
                own = hashes[at[i] : at[i + 1]]
                keys.append(own[: size - -(-percent * size // 100) + 1].view(np.int64))
                points.append(count_tree.point(own).tobytes())
            yield {
                "id": batch.column("id")[rows],
                "copy": batch.column("copy")[rows],
                "n_shingles": sizes.astype(np.int64),
                "set_id": pa.array(ids, mask=sizes == 0),
                "keys": pa.array(keys, pa.list_(pa.int64())),
                "point": pa.array(points, pa.binary()),
            }

    return profile


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys held by two or more sets, as blocks named by their members; ``small`` ones have up to ``SMALL_BLOCK``."""
    for table in whole_groups(batches, ["key"]):
        key, set_id = (table.column(c).to_numpy() for c in ("key", "set_id"))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (set_id[1:] != set_id[:-1])
        key, set_id = key[new], set_id[new]
        far = np.diff(set_id >> CLASS_BIT, prepend=set_id[:1] >> CLASS_BIT) > CLASSES_APART
        at = bounds(key, np.cumsum(far))
        sizes = np.diff(at)
        names = np.add.reduceat(words.mix(set_id.view(np.uint64)), at[:-1]).view(np.int64)
        many = np.repeat(sizes > 1, sizes)
        small = np.repeat(sizes <= SMALL_BLOCK, sizes)
        yield as_batch({"block": np.repeat(names, sizes)[many], "set_id": set_id[many], "small": small[many]})


def _blocks(profiles: DataFrame) -> DataFrame:
    """(block, set_id, small) of the sets that share a key; keys with equal members give one block.

    A task names the blocks of most keys from their sorted rows. Keys of about
    ``CROWD`` sets or more, recognised by one set in ``SAMPLE``, are summed up before
    they are shuffled, so no task holds all their rows. Either way gives every block.
    """
    keys = profiles.select(F.explode("keys").alias("key"), "set_id")
    crowded = F.broadcast(stored(
        keys.where(F.pmod("set_id", F.lit(SAMPLE)) == 0).groupBy("key").count().where(F.col("count") >= CROWD // SAMPLE).select("key"), "crowded-keys"
    ))
    few = grouped(keys.join(crowded, "key", "left_anti"), ["key"], ["set_id"]).mapInArrow(_shared_keys, "block long, set_id long, small boolean")
    many = keys.join(crowded, "key", "left_semi").distinct()
    names = many.groupBy("key").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(set_id))").alias("block")).where("n > 1")
    return few.unionByName(many.join(F.broadcast(names), "key").select("block", "set_id", (F.col("n") <= SMALL_BLOCK).alias("small"))).distinct()


def _forest(labels: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each member to the smallest member of its component."""
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return ids[moved], ids[labels[moved]]


def _block_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "tile"]):
            block, tile, ids, sizes, small = (table.column(c).to_numpy() for c in ("block", "tile", "set_id", "size", "small"))
            points = table.column("point").combine_chunks()
            at = bounds(block, tile)
            lengths = np.diff(at)
            found = []
            # Small blocks need no tree, and have the odd bits of the points only: compare neighbours at each distance.
            end = np.repeat(at[1:], lengths)
            odd = [int.from_bytes(points[x].as_buffer(), "little") if few else 0 for x, few in enumerate(small.tolist())]
            for step in range(1, SMALL_BLOCK):
                i = np.flatnonzero(small & (np.arange(len(ids)) + step < end))
                j = i + step
                for a, b, size_a, size_b in zip(i.tolist(), j.tolist(), sizes[i].tolist(), sizes[j].tolist()):
                    if count_tree.may_link(odd[a], odd[b], size_a, size_b, percent):
                        found.append((ids[a], ids[b]))
            links = [np.array(found, np.int64).reshape(-1, 2).T]
            large = ~small[at[:-1]]
            for first, last in zip(at[:-1][large], at[1:][large]):
                own = [np.frombuffer(points[x].as_buffer(), np.uint8) for x in range(first, last)]
                labels = np.arange(last - first)
                for a, b in count_tree.candidate_pairs(own, sizes[first:last], percent):
                    labels = merge_labels(labels, a, b)
                links.append(np.stack(_forest(labels, ids[first:last])))
            a, b = np.unique(np.concatenate(links, axis=1), axis=1)
            yield as_batch({"a": a, "b": b})

    return run


def _true_links(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["family", "tile"]):
            family, tile, ids = (table.column(c).to_numpy() for c in ("family", "tile", "set_id"))
            shingles = table.column("shingles").combine_chunks()
            values, offsets = shingles.values.to_numpy().view(np.uint64), shingles.offsets.to_numpy()
            links = []
            at = bounds(family, tile)
            for first, last in zip(at[:-1], at[1:]):
                rows = first + np.unique(ids[first:last], return_index=True)[1]
                sets = [values[offsets[r] : offsets[r + 1]] for r in rows]
                links.append(np.stack(_forest(linked(sets, percent), ids[rows])))
            if links:
                a, b = np.concatenate(links, axis=1)
                yield as_batch({"a": a, "b": b})

    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component label of each sorted set, under exact links between the sets."""
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.zeros(len(names), bool)
    for a, b in count_tree.candidate_pairs([count_tree.point(s) for s in sets], sizes, percent):
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        at = bounds(a)
        for first, last in zip(at[:-1], at[1:]):
            i, others = a[first], b[first:last]
            others = others[labels[others] != labels[i]]
            if not len(others):
                continue
            own[codes[starts[i] : starts[i + 1]]] = True
            length = sizes[others]
            ends = np.cumsum(length)
            items = np.arange(ends[-1]) + np.repeat(starts[others] - ends + length, length)
            shared = np.add.reduceat(own[codes[items]].astype(np.int64), ends - length)
            own[codes[starts[i] : starts[i + 1]]] = False
            true = others[shared >= count_tree.needed(sizes[i], length, percent)]
            labels = merge_labels(labels, np.full(len(true), i), true)
    return labels


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words_each: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of at least ``percent`` on word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A document's set holds its distinct shingles of ``words_each`` words; a
    shorter document has its whole word sequence as its one shingle.

    Returns (id, n_shingles, component_id) for every row of ``docs``, where
    ``component_id`` is the smallest id reachable by links, the row's own
    included. NULL and blank texts have no shingles and link with nothing.
    Rows with equal ids each keep their row and their own class. A row with a
    NULL id takes the smallest id of its class, or NULL when there is none.
    ``percent`` is from 50 to 100: below that, sets of very unequal size could link, which the index does not look for.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn("copy", F.xxhash64("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    profiles = stored(
        arrow_map(rows, _profiles(words_each, percent), f"id {id_type}, copy long, n_shingles long, set_id long, keys array<long>, point binary"),
        "shingle-profiles",
    )
    points = profiles.where("point is not null").groupBy("set_id").agg(
        F.first("point").alias("point"), F.first("n_shingles").alias("size"), F.min(F.struct("id", "copy")).alias("row")
    )
    blocks = tiles(stored(_blocks(profiles), "blocks"), "block", "set_id", BLOCK_ROWS).join(points.select("set_id", "size", "point"), "set_id")
    blocks = blocks.withColumn("point", F.when(F.col("small"), F.expr("substring(point, length(point) div 2 + 1)")).otherwise(F.col("point")))
    families = connected(
        grouped(blocks, ["block", "tile"], ["set_id"]).mapInArrow(_block_links(percent), "a long, b long")
    )
    families = families.unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    members = stored(
        tiles(families, "root", "node", FAMILY_ROWS).join(points.select(F.col("set_id").alias("node"), "row"), "node")
        .select("row.id", "row.copy", F.col("node").alias("wanted"), F.col("root").alias("family"), "tile"),
        "family-members",
    )

    size_classes = _size_classes(percent)

    def shingles(batch: pa.RecordBatch) -> Iterator[dict]:
        for part, at, hashes, _, ids in _sets(batch, words_each, size_classes):
            own = np.flatnonzero(ids == batch.column("wanted")[part].to_numpy())
            tiled = np.stack([ids[own], batch.column("tile")[part].to_numpy()[own]])
            own = pa.array(own[np.unique(tiled, axis=1, return_index=True)[1]])  # equal rows give their set once
            yield {
                "set_id": pa.array(ids).take(own), "family": batch.column("family")[part].take(own), "tile": batch.column("tile")[part].take(own),
                "shingles": pa.ListArray.from_arrays(at.astype(np.int32), hashes.view(np.int64)).take(own),
            }

    # Rows with equal ids, or without one, are told apart by their texts, so each set's text is read once.
    same = F.col("r.id").eqNullSafe(F.col("m.id")) & (F.col("r.copy") == F.col("m.copy"))
    near, _ = looked_up(rows, F.struct("id", "copy"), members.select(F.struct("id", "copy")))
    texts = near.alias("r").join(members.alias("m"), same).select("text", "wanted", "family", "tile")
    sets = arrow_map(texts, shingles, "set_id long, family long, tile int, shingles array<long>")
    links = connected(
        grouped(sets, ["family", "tile"]).mapInArrow(_true_links(words_each, percent), "a long, b long")
    )
    classes = profiles.select("id", "n_shingles", "set_id").join(links.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "id", "n_shingles", F.coalesce("root", "set_id").alias("class")
    )
    least = classes.where("class is not null").groupBy("class").agg(F.min("id").alias("least"))
    return classes.join(least, "class", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("least", "id").alias("component_id")
    )

"""Word shingle sets, and exact candidate filtering for set similarity joins.

Shingles are stored as 64-bit hashes. The similarity threshold is an integer ``percent``, so every bound is exact.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollferry.llm.batches import map_texts
from pollferry.llm.hashing import hash_words, ngram_hashes, sorted_distinct
from pollferry.operators.selection import union_by_name
from pollferry.sources.scratch import Workspace

# Extra percentage of a set included in its sketch, beyond the portion that a similar set may lack.
_SKETCH_MARGIN = 10
# Sketches cause the join's largest shuffle. It is split into this many passes, so that only one is on disk at a time.
_SKETCH_PARTS = 2
_SHINGLE_SET_TYPE = pa.struct(
    {"set_key": pa.binary(), "size": pa.int64(), "shingles": pa.list_(pa.int64())}
)


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields an empty set.
    """
    words = hash_words(texts)
    shingles = ngram_hashes(words.hashes, width).view(np.int64)
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(words.hashes[start:end], max(end - start, 1)).view(
                np.int64
            )
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def shingle_set(text: Column | str, width: int, prefix_percent: int = 100) -> Column:
    """Return a struct of a text's 128-bit ``set_key``, its full set ``size`` and its lowest-hashing ``shingles``."""

    def shingle_batch(texts: list[str]) -> pa.Array:
        sets = shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = -(-sizes * prefix_percent // 100)
        prefix_hashes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        keys = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        prefixes = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(prefix_lengths)].astype(np.int32), prefix_hashes
        )
        return pa.StructArray.from_arrays(
            [keys, pa.array(sizes), prefixes], fields=list(_SHINGLE_SET_TYPE)
        )

    return map_texts(shingle_batch, _SHINGLE_SET_TYPE, text)


def sketch(text: Column | str, width: int, percent: int) -> Column:
    """Return a ``shingle_set`` truncated to the shingles that ``filter_candidate_sets`` needs."""
    return shingle_set(text, width, 100 - percent + min(_SKETCH_MARGIN, percent))


def filter_candidate_sets(
    sets: DataFrame, sketches: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Keep the ``sets`` that may have a similar set. Each row has its ``size`` and the minimum ``node`` of its sketches.

    At most ``100 - percent`` percent of a set's shingles are missing from a similar set, and its sketch exceeds that
    by a margin, so the sketches of similar sets overlap by at least that margin. A set with too many shingles unique
    to its sketch cannot reach this overlap. This prunes most of a corpus using only a third of its shingles.
    """
    postings = sketches.select(
        "node",
        F.xxhash64("set_key").alias("mark"),
        F.explode("shingles").alias("shingle"),
    )

    def count_unshared_shingles(partition_id: int) -> DataFrame:
        by_shingle = postings.filter(
            F.pmod("shingle", F.lit(_SKETCH_PARTS)) == partition_id
        ).groupBy("shingle")
        shingle_stats = by_shingle.agg(
            F.min("node").alias("node"),
            (F.min("mark") == F.max("mark")).alias("one_set"),
        )
        return workspace.store(shingle_stats.filter("one_set").groupBy("node").count())

    unshared_counts = (
        union_by_name(map(count_unshared_shingles, range(_SKETCH_PARTS)))
        .groupBy("node")
        .agg(F.sum("count").alias("own"))
    )
    margin = min(_SKETCH_MARGIN, percent)
    sketch_size, min_overlap = (
        F.ceil(F.col("size") * size_percent / 100)
        for size_percent in (100 - percent + margin, margin)
    )
    return (
        sets.join(unshared_counts, "node", "left")
        .filter(sketch_size - F.zeroifnull("own") >= min_overlap)
        .drop("own")
    )


def rare_shingles(sets: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return prefix-filter postings (``node``, ``shingle``) in which any two similar sets share a shingle.

    A set's prefix is its rarest shingles, one more than a similar set may lack. Shingles unique to one set are dropped.
    """
    postings = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_counts = workspace.store(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    ranked = postings.join(shared_counts, "shingle").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return ranked.filter(
        F.col("rank") * 100.0 >= F.col("size") * float(percent)
    ).select("node", "shingle")

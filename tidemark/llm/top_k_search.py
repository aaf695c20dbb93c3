"""Exact top-k inner-product search by columnar branch and bound.

Vectors lie in blocks, one array per dimension.  For a block of queries the
inner products grow some dimensions at a time; after each step the part still
missing is at most the product of the remaining lengths, so candidates that
cannot reach a query's k-th best score any more leave the block.  All scores
are integers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved

EXACT = 2.0**52
TILE_QUERIES = 256
TILE_ROWS = 1024


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), finite), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Every component x as the integer floor(scale * x)."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * F.lit(float(scale))).cast("long"))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block: its ids, and its components dimension by dimension, in as few bytes each as they need."""
    rows = rows.sort_values("id", kind="stable")
    width = max((len(v) for v in rows["vector"]), default=0)
    columns = np.zeros((width, len(rows)), np.int64)
    for i, v in enumerate(rows["vector"]):
        columns[: len(v), i] = v
    if columns.min(initial=0) >= -(2**15) and columns.max(initial=0) < 2**15:
        columns = columns.astype(np.int16)
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "columns": [columns.tobytes()], "bytes": [columns.itemsize]})


def _unpack(ids: bytes, columns: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    return own, np.frombuffer(columns, f"i{size}").reshape(-1, len(own)).astype(np.int64)


def _tails(columns: np.ndarray, step: int) -> list[np.ndarray]:
    """For every step, the length of what each vector still has from there on, rounded up."""
    squares = np.square(columns.astype(float))
    return [np.sqrt(squares[at:].sum(axis=0)) * (1 + 1e-9) for at in range(0, len(columns) + step, step)]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray, k: int, floor: np.ndarray, step: int = 16
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query ``(position, ids, scores)`` of its k best in a block.

    ``queries`` and ``columns`` hold one row per dimension.  ``floor`` is each
    query's k-th best score so far; it rises in place, and lower scores are
    left out.  Ties go to the smaller id.
    """
    width = max(len(queries), len(columns))
    queries = np.pad(queries, ((0, width - len(queries)), (0, 0)))
    columns = np.pad(columns, ((0, width - len(columns)), (0, 0)))
    largest = np.abs(queries).astype(float).max(initial=0) * np.abs(columns).astype(float).max(initial=0) * max(width, 1)
    if largest < EXACT:
        queries, columns = queries.astype(float), columns.astype(float)
    else:
        queries, columns, step = queries.astype(object), columns.astype(object), max(width, 1)
    query_tails, tails = _tails(queries, step), _tails(columns, step)
    scores = np.zeros((queries.shape[1], len(ids)), columns.dtype)
    own = query_ids[:, None] == ids[None, :]
    left = np.arange(len(ids))
    for n, at in enumerate(range(0, width, step), 1):
        scores = scores + queries[at : at + step].T @ columns[at : at + step][:, left]
        if at + step >= width:
            break
        rest = query_tails[n][:, None] * tails[n][left][None, :] + 1
        if len(left) > k and not np.isfinite(floor).all():
            least = np.where(own[:, left], -np.inf, scores - rest)
            floor[:] = np.maximum(floor, np.partition(least, len(left) - k, axis=1)[:, len(left) - k])
        alive = (scores + rest >= floor[:, None]).any(axis=0)
        if not alive.all():
            left, scores = left[alive], scores[:, alive]
    for i in range(len(query_ids)):
        keep = np.flatnonzero((scores[i] >= floor[i]) & ~own[i, left])
        order = keep[np.lexsort((ids[left[keep]], -scores[i][keep].astype(float)))] if largest < EXACT else np.array(sorted(keep, key=lambda j: (-scores[i][j], ids[left[j]])), np.int64)
        best = order[:k]
        if len(best) == k:
            floor[i] = max(floor[i], float(scores[i][best[-1]]) if largest < EXACT else -np.inf)
        if len(best):
            yield i, ids[left[best]], scores[i][best]


def top_k(vectors: DataFrame, is_query: Column, id_column: str = "vec_id", vector_column: str = "embedding", k: int = 10, scale: int = 1024, block_rows: int = 8192, query_rows: int = 8192) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    Every component x counts as floor(scale * x).  ``is_query`` marks the query
    rows; their candidates are all rows with another id.  Returns query_id,
    rank (from 1), vec_id and score, ties to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component take
    no part.  A shorter vector counts as padded with zeros.  An id that occurs
    in several rows is one candidate per row, and as a query its smallest
    vector counts.  Scores beyond 64 bits are cut to the nearest long.  An
    empty table gives an empty result.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"), scaled(F.col(vector_column), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    total = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, asked = max(1, -(-total[0] // block_rows)), max(1, -(-total[1] // query_rows))
    packed = "block int, ids binary, columns binary, bytes int"
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block")
    columns = saved(rows.select(dealt(blocks), "id", "vector").groupBy("block").applyInPandas(_pack, packed), "vector-blocks")
    once = rows.where("asked").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = saved(once.select(dealt(asked), "id", "vector").groupBy("block").applyInPandas(_pack, packed), "query-blocks")
    queries = queries.toDF("query_block", "query_ids", "queries", "query_bytes")

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floors: dict[tuple[int, int], np.ndarray] = {}
        for part in parts:
            for row in part.itertuples(index=False):
                query_ids, asked_columns = _unpack(row.query_ids, row.queries, row.query_bytes)
                ids, own = _unpack(row.ids, row.columns, row.bytes)
                for at in range(0, len(query_ids), TILE_QUERIES):
                    some = slice(at, at + TILE_QUERIES)
                    floor = floors.setdefault((row.query_block, at), np.full(len(query_ids[some]), -np.inf))
                    for start in range(0, len(ids), TILE_ROWS):
                        tile = slice(start, start + TILE_ROWS)
                        found = list(search_block(query_ids[some], asked_columns[:, some], ids[tile], own[:, tile], k, floor))
                        if found:
                            yield pd.DataFrame({
                                "query_id": np.repeat(query_ids[some][[i for i, _, _ in found]], [len(x) for _, x, _ in found]),
                                "vec_id": np.concatenate([x for _, x, _ in found]),
                                "score": [max(-(2**63), min(2**63 - 1, int(s))) for _, _, x in found for s in x],
                            })

    # Every task reads its blocks from files: no copies of the queries are shuffled or broadcast.
    best = columns.hint("shuffle_replicate_nl").crossJoin(queries).mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

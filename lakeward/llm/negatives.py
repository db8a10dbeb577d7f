"""Hard negatives for contrastive training: near rows of another label, from blocks chosen by zone maps.

Rows are laid out along a Hilbert curve through their vectors, within their label, and written
as Parquet in blocks of a few hundred.  A zone map holds each block's labels and the range of
every dimension.  Interval arithmetic turns these ranges into bounds of an anchor's score with
any row of a block, so only blocks that can hold a row inside one of the anchor's score windows
are read for it.  The window of its positives starts at the best scores in its own block; those
of its negatives lie just below its positives.

Anchors travel in tiles of a fixed size.  A tile is compared with all zone maps and then with
the rows of the chosen blocks, both dealt over many tasks in shares of a fixed size, and each
task returns only the best rows of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm import arrays
from lakeward.session import cut_lineage

BLOCK_BITS = 9
TILE = 1 << 14
#: Blocks, on average, that a task holds at once for one tile.
SHARE = 1 << 8
CURVE_BITS = 4
SCALE = 256
#: Quantised components end here, so that scores of up to 8,192 dimensions fit 64 bits.
LARGEST = 1 << 25
FAR = 1 << 62
LONGS = pa.list_(pa.int64())
ROUTES = pa.schema([("tile", pa.int64()), ("block", pa.int64())])
FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.Array) -> np.ndarray:
    data, offsets = arrays.text_bytes(column)
    return data.view(np.int32).reshape(len(offsets) - 1, -1) if len(data) else np.zeros((len(offsets) - 1, 0), np.int32)


def _binary(rows: np.ndarray) -> pa.Array:
    rows = np.ascontiguousarray(rows)
    width = rows.itemsize * rows.shape[1]
    return arrays.binary_column(rows.view(np.uint8).ravel(), np.arange(len(rows) + 1) * width)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (dimensions of 0 to 2**bits - 1) on a Hilbert curve, as bytes in order.

    Follows the curve from its largest cubes to its smallest: each level reflects or swaps the
    axes of the levels below, and a Gray code of the axes' bits gives the place.
    """
    axes = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for i in range(len(axes)):
            high = axes[i] >> np.uint32(level) & np.uint32(1)
            swap = np.where(high, 0, (axes[0] ^ axes[i]) & low).astype(np.uint32)
            axes[0] ^= np.where(high, low, swap).astype(np.uint32)
            axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(axes.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint32(level) & np.uint32(1), np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= turn
    levels = np.stack([axes >> np.uint32(level) & np.uint32(1) for level in range(bits - 1, -1, -1)])
    return np.packbits(levels.transpose(2, 0, 1).reshape(len(cells), -1).astype(np.uint8), axis=1)


def _quantised(dimensions: int, widest: float) -> Callable:
    """Vectors as integers, floor(256 x), with their place on the curve."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            size = np.diff(vectors.offsets.to_numpy())
            rows = np.zeros((len(size), dimensions))
            rows[np.arange(dimensions) < size[:, None]] = vectors.flatten().to_numpy()
            cells = np.clip((rows / widest + 1) * (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            rows = np.clip(np.floor(SCALE * rows), -LARGEST, LARGEST).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), _binary(rows), _binary(hilbert_keys(cells, CURVE_BITS))],
                                             ["vec_id", "label", "vector", "curve"])

    return run


def curve_blocks(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, label, embedding) with integer vectors, written in blocks along the curve: block, vec_id, label, vector."""
    size = rows.agg(F.max(F.size("embedding")), F.max(F.array_max(F.transform("embedding", F.abs)))).first()
    packed = rows.mapInArrow(_quantised(max(size[0] or 0, 1), size[1] or 1), "vec_id long, label long, vector binary, curve binary")
    placed = packed.repartitionByRange("label", "curve", "vec_id").sortWithinPartitions("label", "curve", "vec_id")
    return cut_lineage(placed.select(F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block"), "vec_id", "label", "vector"), "vector-blocks")


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows regrouped so that neighbours of one block come together."""
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        cut = arrays.runs(batch.column("block").to_numpy())
        for a, b in zip(cut[:-2], cut[1:-1]):
            yield batch.slice(a, b - a)
        held = batch.slice(cut[-2]) if len(cut) > 1 else None
    if held is not None:
        yield held


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of ``a`` and ``b``; as floats where these are exact too."""
    reach = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return a.astype(np.float64) @ b.astype(np.float64).T if reach < 1 << 53 else a.astype(np.int64) @ b.astype(np.int64).T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of each anchor with any vector between ``low`` and ``high``, for many such boxes."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _product(up, low) + _product(down, high), _product(up, high) + _product(down, low)


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _by_block(batches):
        label, vectors = batch.column("label").to_numpy(), _matrix(batch.column("vector"))
        yield pa.RecordBatch.from_arrays([batch.column("block")[:1], pa.array([label.min()]), pa.array([label.max()]), _binary(vectors.min(0)[None]), _binary(vectors.max(0)[None])],
                                         ["block", "first_label", "last_label", "low", "high"])


def _anchors(every: int, count: int) -> Callable:
    """Anchors, each with the window of its positives: from the ``count``-th best score within its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_block(batches):
            ids, label, vectors = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"))
            at = np.flatnonzero(ids % every == 0)
            scores = _product(vectors[at], vectors).astype(np.int64)
            scores[(label[at][:, None] != label) | (ids[at][:, None] == ids)] = -FAR
            least = np.sort(scores, 1)[:, -count] if len(ids) >= count else np.full(len(at), -FAR)
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at)) for c in ("vec_id", "label", "vector")), pa.array([[int(x)] for x in least], LONGS), pa.array([[FAR]] * len(at), LONGS)],
                                             ["vec_id", "label", "vector", "least", "most"])

    return run


class Tile:
    """Anchors with their score windows, which look for rows of their own label or of others."""

    def __init__(self, anchors: pa.Table, same: bool):
        columns = {c: anchors.column(c).combine_chunks() for c in anchors.column_names}
        self.ids, self.labels, self.vectors = columns["vec_id"].to_numpy(), columns["label"].to_numpy(), _matrix(columns["vector"])
        self.least, self.most = (columns[c].flatten().to_numpy().reshape(len(self.ids), -1).copy() for c in ("least", "most"))
        self.same = same

    def needs(self, low: np.ndarray, high: np.ndarray, first_label: np.ndarray, last_label: np.ndarray) -> np.ndarray:
        """Which anchors (rows) have to read which of the blocks (columns) with these zone maps."""
        lowest, highest = score_bounds(self.vectors, low, high)
        label = self.labels[:, None]
        fits = (first_label <= label) & (label <= last_label) if self.same else (first_label != label) | (last_label != label)
        windows = np.zeros_like(fits)
        for least, most in zip(self.least.T[:, :, None], self.most.T[:, :, None]):
            windows |= (highest >= least) & (lowest <= most) & (least <= most)
        return fits & windows

    def read(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Anchor, window, score (negated) and row for each row of one block that lies in a window."""
        need = np.flatnonzero(self.needs(vectors.min(0)[None], vectors.max(0)[None], labels.min(), labels.max())[:, 0])
        for start in range(0, len(need), 1 << 11):
            at = need[start:start + (1 << 11)]
            scores = _product(self.vectors[at], vectors).astype(np.int64)
            fits = ((self.labels[at][:, None] == labels) == self.same) & (self.ids[at][:, None] != ids)
            for window in range(self.least.shape[1]):
                anchor, row = np.nonzero(fits & (scores >= self.least[at, window, None]) & (scores <= self.most[at, window, None]))
                yield np.stack([at[anchor], np.full(len(anchor), window), -scores[anchor, row], ids[row]])

    def best(self, found: list[np.ndarray], count: int) -> np.ndarray:
        """The best ``count`` rows of each window; a full window starts at its last one's score from now on."""
        rows = np.concatenate(found, 1)
        rows = rows[:, np.lexsort(rows[::-1])]
        cut = arrays.runs(rows[0], rows[1])
        rank = np.arange(rows.shape[1]) - np.repeat(cut[:-1], np.diff(cut))
        last = rows[:, rank == count - 1]
        self.least[last[0], last[1]] = -last[2]
        return rows[:, rank < count]


def _routes(same: bool) -> Callable:
    def run(anchors: pa.Table, zones: pa.Table) -> pa.Table:
        if not anchors.num_rows or not zones.num_rows:
            return ROUTES.empty_table()
        tile, needed = Tile(anchors, same), []
        low, high = (_matrix(zones.column(c).combine_chunks()) for c in ("low", "high"))
        first, last = (zones.column(c).to_numpy() for c in ("first_label", "last_label"))
        for i in range(0, len(low), 64):
            needed.append(tile.needs(*(x[i:i + 64] for x in (low, high, first, last))).any(0))
        return zones.select(["tile", "block"]).filter(pa.array(np.concatenate(needed)))

    return run


def _found(same: bool, count: int) -> Callable:
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not anchors.num_rows or not rows.num_rows:
            return FOUND.empty_table()
        tile, best, size = Tile(anchors, same), [np.zeros((4, 0), np.int64)], 0
        for batch in _by_block(rows.sort_by("block").combine_chunks().to_batches()):
            best.extend(tile.read(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"))))
            if sum(x.shape[1] for x in best[1:]) > best[0].shape[1] + (1 << 16):
                best = [tile.best(best, count)]
        anchor, window, score, row = tile.best(best, count)
        return pa.Table.from_arrays([pa.array(x) for x in (tile.ids[anchor], window, row, -score)], schema=FOUND)

    return run


def _search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, same: bool, count: int) -> DataFrame:
    """The best ``count`` rows in each anchor's windows: anchor_id, window (from 0), vec_id, score, rank (from 1)."""
    tiles = -(-anchors.count() // TILE) or 1
    parts = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(-(-zones.count() // SHARE), -(-parts // tiles))
    of_share = F.pmod(F.xxhash64("block"), F.lit(shares)).alias("share")
    copies = anchors.select(F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"), "*")
    grouped = copies.groupBy("tile", "share")
    mapped = zones.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long"))).alias("tile"), of_share, "*")
    # A block that two tasks wrote has two zone maps.
    routes = grouped.cogroup(mapped.groupBy("tile", "share")).applyInArrow(_routes(same), "tile long, block long").distinct()
    chosen = blocks.join(routes, "block").select("tile", of_share, "block", "vec_id", "label", "vector")
    found = grouped.cogroup(chosen.groupBy("tile", "share")).applyInArrow(_found(same, count), "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` has vec_id, label and embedding; every vec_id divisible by ``every`` is an anchor.
    A score is the inner product of two vectors of floor(256 x).  An anchor's positives are the
    ``positives`` best other rows of its label; the negatives of each are the ``negatives`` best
    rows of other labels that score ``least`` to ``most`` percent of the positive.  Equal scores
    rank by vec_id.

    Rows without vec_id or label, or whose vector is null or has a null or non-finite component,
    take no part.  Of rows that share a vec_id the one with the smallest label and vector counts;
    shorter vectors end in zeros; components beyond 131,072 count as that.  Other columns are ignored.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null and label is not null").where(whole)
    blocks = curve_blocks(valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    zones = cut_lineage(blocks.mapInArrow(_zones, "block long, first_label long, last_label long, low binary, high binary"), "zone-maps")
    anchors = cut_lineage(blocks.mapInArrow(_anchors(every, positives), "vec_id long, label long, vector binary, least array<long>, most array<long>"), "anchors")
    near = cut_lineage(_search(anchors, blocks, zones, True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("window")), "positives")
    # Windows in whole numbers; a missing positive leaves an empty one.
    score = [F.max(F.when(F.col("window") == i, F.col("positive_score"))) for i in range(positives)]
    low = F.array(*[F.coalesce(-F.floor(-s * least / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(1)) for s in score])
    high = F.array(*[F.coalesce(F.floor(s * most / F.lit(100).cast("decimal(3,0)")).cast("long"), F.lit(0)) for s in score])
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(low.alias("least"), high.alias("most"))
    far = _search(cut_lineage(anchors.drop("least", "most").join(windows, "vec_id"), "windows"), blocks, zones, False, negatives)
    return far.join(near, ["anchor_id", "window"]).select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

"""Remove passages that occur earlier in the corpus.

Windows of 20 words are compared over all documents. Each window has an anchor, the
smallest hash of its four-word runs, which equal windows share. Neighbouring windows
with one anchor form a segment, about nine windows long, so a document gives one
row per segment, not per window.

1. Equal segments are merged, and anchors that occur once are left out.
2. What remains is dealt to shards by anchor. Every shard builds an FM-index of its
   segments and streams them against it, which finds, for each window, the first
   document that has it.
3. Each document learns which of its segments or windows an earlier document has.
   Repeats inside the document are found on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfit.llm.fm_index import FmIndex
from tallyfit.llm.tokens import Words, column, find_words, mix, multipliers, slices, window_hashes, window_starts
from tallyfit.sources.tables import table_path

WINDOW, RUN = 20, 4
SHARD_WORDS = 1_000_000  # about, per FM-index
PIECE = 64  # most windows of a segment that are searched one after the other
CROWDED = 20_000  # an anchor with more different segments is dealt out by whole windows instead


class Segments:
    """Runs of neighbouring windows with one anchor, for a slice of texts."""

    def __init__(self, words: Words, length: int):
        self.hashes = words.hashes()
        self.starts = window_starts(words.first, length)  # of the windows
        self.windows = window_hashes(self.hashes, length)[self.starts]
        least, reach, span = window_hashes(self.hashes, RUN), 1, length - RUN + 1
        while reach < span:
            step = min(reach, span - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        self.anchors = anchors = least[self.starts]
        new = np.ones(len(anchors), dtype=bool)
        new[1:] = (np.diff(self.starts) != 1) | (anchors[1:] != anchors[:-1])
        self.first = np.flatnonzero(new)  # window that begins each segment
        self.size = np.diff(np.append(self.first, len(anchors)))
        self.anchor, self.text = anchors[self.first], words.text_of[self.starts[self.first]]
        offset = np.arange(len(anchors)) - np.repeat(self.first, self.size)
        values = self.windows * multipliers(int(self.size.max(initial=1)), 73)[offset]
        self.key = mix((np.add.reduceat(values, self.first) if len(values) else values) + self.size.astype(np.uint64))

    def parts(self, which: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Cut some segments into parts of at most ``most`` windows: first window and number of windows of each."""
        count = -(-self.size[which] // most)
        skip = (np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)) * most
        owner = np.repeat(which, count)
        return self.first[owner] + skip, np.minimum(most, self.size[owner] - skip)


def _segments(length: int):
    """Batches of (doc_id, text) to a row per segment."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Segments(find_words(column(batch, "text")), length)
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id").take(pa.array(found.text)), pa.array(found.key.view(np.int64))], names=["doc_id", "segment"])
    return run


def _merged_segments(length: int):
    """Batches of (doc_id, text) to a row per different segment, with its first document and its number.

    Segments that very many documents share leave a task once per batch, so no
    shuffle partition gets a row for each of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(column(part, "doc_id").to_numpy(), Segments(find_words(column(part, "text")), length)) for part in slices(iter([batch]))]
            if parts:
                keys, anchors, docs = (np.concatenate(x) for x in zip(*((f.key, f.anchor, ids[f.text]) for ids, f in parts), strict=True))
                order = np.lexsort((docs, keys))
                new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
                yield pa.RecordBatch.from_arrays([pa.array(anchors[order][new].view(np.int64)), pa.array(keys[order][new].view(np.int64)), pa.array(docs[order][new]),
                                                  pa.array(np.diff(np.append(new, len(keys))))], names=["anchor", "segment", "first", "n"])
    return run


def _salted(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Values that are equal only inside one text of a slice."""
    return values ^ mix(text.astype(np.uint64) + np.uint64(1))


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each; a null list is empty."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    return np.asarray(lists.flatten()), np.repeat(np.arange(len(lists)), sizes)


def _pieces(length: int, shards: int):
    """Batches of (doc_id, text, wanted, crowded) to the words of the wanted segments, each with its shard.

    Of the documents of a slice that share a window of a crowded segment, only the first sends its
    words. The others leave without words, as windows that an earlier document has, so that a
    passage of very many documents doesn't fill one shard with its copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(b.filter(column(b, "wanted").is_valid()) for b in batches):
            words = find_words(column(batch, "text"))
            found = Segments(words, length)
            keys = _salted(found.key, found.text)
            whole, split = (np.flatnonzero(np.isin(keys, _salted(values.view(np.uint64), text)))
                            for values, text in (_listed(column(batch, name)) for name in ("wanted", "crowded")))
            parts = [found.parts(whole, PIECE), found.parts(split, 1)]
            single = parts[1][0]
            ids, holder = column(batch, "doc_id").to_numpy(), words.text_of[found.starts[single]]
            order = np.lexsort((single, ids[holder], found.windows[single]))
            new = np.append(True, np.diff(found.windows[single][order]) != 0)[:len(order)]
            later = order[ids[holder][order] > ids[holder][order][np.flatnonzero(new)][np.cumsum(new) - 1]]
            parts[1] = tuple(part[order[new]] for part in parts[1])
            window, count = (np.concatenate(both) for both in zip(*parts, strict=True))
            begin = found.starts[window]
            deal = np.where(np.arange(len(window)) < len(parts[0][0]), found.anchors[window], found.windows[window]) % np.uint64(shards)
            text = words.text_of[begin]
            content = [found.hashes[b:b + n + length - 1].tobytes() for b, n in zip(begin, count, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(deal.astype(np.int32)), column(batch, "doc_id").take(pa.array(text)), pa.array(begin - words.first[text]), pa.array(content, pa.binary())],
                                             names=["shard", "doc_id", "start", "words"])
            if len(later):
                begin, owner = found.starts[single[later]], ids[holder[later]]
                yield pa.RecordBatch.from_arrays([pa.array((owner % shards).astype(np.int32)), pa.array(owner), pa.array(begin - words.first[holder[later]]), pa.nulls(len(later), pa.binary())],
                                                 names=["shard", "doc_id", "start", "words"])
    return run


def _search(length: int):
    """A shard's pieces to the windows that an earlier document has: (doc_id, start)."""
    def run(pieces: pa.Table) -> pa.Table:
        answered = pieces.filter(pc.is_null(pieces["words"])).select(["doc_id", "start"]).rename_columns(["doc_id", "value"])
        pieces = pieces.filter(pc.is_valid(pieces["words"]))
        if not pieces.num_rows:
            return answered
        content = pieces["words"].to_pylist()
        words = np.frombuffer(b"".join(content), dtype=np.uint64)
        first = np.cumsum([0, *(len(c) // 8 for c in content)])
        docs, starts = (pieces[c].to_numpy() for c in ("doc_id", "start"))
        index = FmIndex(words, first[:-1], length)
        owner = index.least(np.insert(np.repeat(docs, np.diff(first)), first[:-1], np.iinfo(np.int64).max))
        groups = index.windows(words, first)
        piece = np.repeat(np.arange(len(docs)), np.diff(first))
        earlier = np.flatnonzero((groups >= 0) & (owner[groups] < docs[piece]))
        own = piece[earlier]
        return pa.concat_tables([answered, pa.table({"doc_id": docs[own], "value": starts[own] + earlier - first[own]}, schema=answered.schema)])
    return run


def _keep(length: int):
    """Batches of (doc_id, text, segments, windows) to the words that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(column(batch, "text"))
            found = Segments(words, length)
            repeated = np.ones(len(found.starts), dtype=bool)
            window_text = words.text_of[found.starts]
            repeated[np.unique(_salted(found.windows, window_text), return_index=True)[1]] = False
            values, text = _listed(column(batch, "segments"))
            repeated |= np.repeat(np.isin(_salted(found.key, found.text), _salted(values.view(np.uint64), text)), found.size)
            cover = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(cover, found.starts[repeated], 1)
            values, text = _listed(column(batch, "windows"))
            np.add.at(cover, words.first[text] + values, 1)
            ends = np.concatenate([found.starts[repeated], words.first[text] + values]) + length
            np.subtract.at(cover, ends, 1)
            kept = np.cumsum(cover[:-1]) == 0
            # Kept words with one space after each, as one run of bytes.
            begin, size = words.start[kept], (words.end - words.start)[kept] + 1
            at = np.cumsum(size) - size
            out = words.data[np.minimum(np.repeat(begin - at, size) + np.arange(int(size.sum())), len(words.data) - 1)] if len(size) else words.data[:0]
            out[at + size - 1] = 0x20
            counts = np.append(0, np.cumsum(kept))[words.first]
            edges, raw = np.append(at, len(out))[counts], out.tobytes()
            texts = [raw[a:max(a, b - 1)].decode() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(words.counts), pa.array(words.counts - np.diff(counts)), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Remove every word in a run of ``length`` words that also begins earlier: ``doc_id, n_words, n_removed, kept``.

    Earlier is a smaller doc_id, or a place before in the same text. ``kept`` has the
    remaining words with one space between. A null text has no words. Rows that repeat a
    doc_id should repeat its text and get the same answer. A row without doc_id only
    loses repeats of its own. An empty table gives no rows."""
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    merged = known.mapInArrow(_merged_segments(length), "anchor long, segment long, first long, n long").repartition("anchor")
    merged = merged.groupBy("anchor", "segment").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    by_anchor = Window.partitionBy("anchor")
    merged = merged.withColumns({"total": F.sum("n").over(by_anchor), "kinds": F.count(F.lit(1)).over(by_anchor)}).where("total > 1")
    repeated = merged.select("segment", "first", "n", (F.col("kinds") > CROWDED).alias("crowded")).checkpoint()

    shards = max(1, repeated.count() * (length + 8) // SHARD_WORDS)
    wanted = repeated.groupBy(F.col("first").alias("doc_id")).agg(F.collect_list(F.when(~F.col("crowded"), F.col("segment"))).alias("wanted"),
                                                                  F.collect_list(F.when(F.col("crowded"), F.col("segment"))).alias("crowded"))
    # A left join, as at the end: Spark then shuffles the texts once for both.
    pieces = docs.join(wanted, "doc_id", "left").mapInArrow(_pieces(length, shards), "shard int, doc_id long, start long, words binary")
    windows = pieces.groupBy("shard").applyInArrow(_search(length), "doc_id long, value long")

    places = known.mapInArrow(_segments(length), "doc_id long, segment long")
    segments = places.join(repeated.where("n > 1").select("segment", "first"), "segment").where("doc_id > first")
    rows = segments.select("doc_id", "segment", F.lit(None).cast("long").alias("window")).union(windows.select("doc_id", F.lit(None).cast("long"), "value"))
    lists = rows.groupBy("doc_id").agg(F.collect_set("segment").alias("segments"), F.collect_set("window").alias("windows"))
    return docs.join(lists, "doc_id", "left").mapInArrow(_keep(length), "doc_id long, n_words long, n_removed long, kept string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    kept = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

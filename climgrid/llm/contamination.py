"""Find passages of a benchmark in documents by the q-gram lemma and banded alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.rows import keep_rows, slices, texts_of
from climgrid.session import ship_code

Q = 8
SEGMENT = 80
SHORTEST = 32
CHARS_PER_EDIT = 13
BITMAP_BITS = 22
SLICE = 1 << 20
BLOCK_BYTES = 2 << 20
PAIRS = 2 << 20
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Up to 16 bytes that stand there forty times or more in a row; what stays of them holds three passages.
REPEATS = re.compile(rb"(?s)(.{1,16}?)\1{39,}+")
LEFT_OF_REPEATS = 3 * SEGMENT
_MIX = np.uint64(0x9E3779B97F4A7C15)


def plain(text: bytes) -> bytes:
    """Lower-cased, each run of ASCII white space one blank."""
    return b" ".join(text.decode("utf-8", "replace").lower().encode().split())


def without_long_repeats(text: bytes) -> bytes:
    """The text with each sign or short pattern that repeats for long, as in rulers and tables, cut to a few hundred bytes.

    No passage is longer than what stays, so whatever could be found in the whole
    stretch can be found in the rest.
    """
    return REPEATS.sub(lambda m: m.group()[:len(m.group(1)) * (LEFT_OF_REPEATS // len(m.group(1)) + 1)], text)


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as one number each."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), "<u8", data, strides=(1,)).astype(np.uint64)


@dataclass(frozen=True)
class PassageIndex:
    """Items of the benchmark, end to end in ``data``, and where each q-gram stands in them."""

    items: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    needed: np.ndarray
    bitmap: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    short: dict[bytes, list[tuple[list[bytes], int]]]

    @staticmethod
    def build(rows: list[tuple[int, bytes]]) -> PassageIndex:
        """Index every q-gram of every item.

        A passage is any 80 bytes of an item, or all of a shorter one. One of m
        bytes may differ in m / 13 edits, k; then at least m + 1 - q - k * q of
        its q-grams are unharmed. Items under 32 bytes share too few q-grams for
        that; they are kept as words, by their first one, and must be met word for word.
        """
        kept = [(item, data) for item, text in rows if len(data := np.frombuffer(plain(text), np.uint8)) >= SHORTEST]
        short: dict[bytes, list[tuple[list[bytes], int]]] = {}
        for item, text in rows:
            words = WORD.findall(plain(text)) if len(plain(text)) < SHORTEST else []
            if words:
                short.setdefault(words[0], []).append((words, item))
        sizes = np.array([len(data) for _, data in kept], np.int64)
        passage = np.minimum(sizes, SEGMENT)
        grams = np.concatenate([np.empty(0, np.uint64), *(_grams(data) for _, data in kept)])
        counts = sizes - Q + 1
        owner = np.repeat(np.arange(len(kept)), counts)
        offset = np.arange(len(grams)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = np.argsort(grams, kind="stable")
        distinct, first = np.unique(grams[order], return_index=True)
        bitmap = np.zeros(1 << BITMAP_BITS, bool)
        bitmap[distinct * _MIX >> np.uint64(64 - BITMAP_BITS)] = True
        return PassageIndex(np.array([item for item, _ in kept], np.int64),
                            np.concatenate([np.empty(0, np.uint8), *(data for _, data in kept)]), np.cumsum(sizes) - sizes,
                            sizes, passage + 1 - Q - passage // CHARS_PER_EDIT * Q, bitmap, distinct,
                            np.append(first, len(grams)), owner[order], offset[order], short)

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, item, edits) of each item with a passage within its edit budget in a text."""
        texts = [plain(t) for t in texts]
        exact = np.array(sorted(self._word_for_word(texts)), np.int64).reshape(-1, 3).T
        return tuple(np.concatenate(both) for both in zip(self._similar(texts), exact))

    def _word_for_word(self, texts: list[bytes]) -> set[tuple[int, int, int]]:
        """Short items whose words stand in a text one after another."""
        found = set()
        for number, text in enumerate(texts if self.short else ()):
            words = WORD.findall(text)
            if self.short.keys().isdisjoint(words):
                continue
            for at, word in enumerate(words):
                found.update((number, item, 0) for own, item in self.short.get(word, ()) if words[at:at + len(own)] == own)
        return found

    def _similar(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longer items, by shared q-grams and alignment."""
        none = np.empty(0, np.int64)
        if not len(self.items):
            return none, none, none
        gap = b"\0" * (2 * SEGMENT)
        data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
        at = self._shared(data)
        if not len(at):
            return none, none, none
        grams = np.ndarray((len(data) - Q + 1,), "<u8", data, strides=(1,))[at]
        place = np.searchsorted(self.grams, grams)
        place[place == len(self.grams)] = 0
        real = self.grams[place] == grams
        at, place = at[real], place[real]
        if (self.first[place + 1] - self.first[place]).sum() > PAIRS:
            shorter = [without_long_repeats(t) for t in texts]
            if shorter != texts:
                del data, at, place, grams, real
                return self._similar(shorter)
        found = [self._postings(at[part], place[part], len(data)) for part in self._parts(at, place)]
        if not sum(len(owner) for owner, *_ in found):
            return none, none, none
        dense = tuple(np.concatenate(column) for column in zip(*found))
        ends = np.cumsum([len(t) + len(gap) for t in texts]) + len(gap) // 2
        owner, start, last, low, shared = dense
        pair = np.searchsorted(ends, low + last + BAND, side="right") * len(self.items) + owner
        pairs, pair = np.unique(pair, return_inverse=True)
        budget = np.minimum(self.sizes[pairs % len(self.items)], SEGMENT) // CHARS_PER_EDIT
        edits = budget + 1
        order = np.lexsort((-shared, pair))
        best = order[np.unique(pair[order], return_index=True)[1]]
        np.minimum.at(edits, pair[best], self._align(data, owner[best], last[best], low[best]))
        # An edit harms q of the q-grams at most, so passages that share too few cannot have fewer edits.
        lost = np.minimum(self.sizes[owner], SEGMENT) + 1 - Q - shared
        unsettled = np.flatnonzero(-(-lost // Q) < edits[pair])
        for some in np.array_split(unsettled, len(unsettled) // 4096 + 1):
            each = last[some] - start[some] + 1
            row = np.repeat(some, each)
            begin = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + start[row]
            np.minimum.at(edits, pair[row], self._align(data, owner[row], begin, low[row]))
        good = edits <= budget
        text, item = np.divmod(pairs[good], len(self.items))
        return text, self.items[item], edits[good]

    def _parts(self, at: np.ndarray, place: np.ndarray) -> Iterator[slice]:
        """Cut shared q-grams into stretches of the text that meet about ``PAIRS`` places of the benchmark each.

        Neighbouring stretches overlap by more than a passage, so none is lost at a cut.
        """
        met = np.cumsum(self.first[place + 1] - self.first[place])
        start = 0
        while start < len(at):
            end = max(int(np.searchsorted(met, met[start] + PAIRS)), int(np.searchsorted(at, at[start] + 4 * SEGMENT)))
            yield slice(start, end)
            start = len(at) if end >= len(at) else int(np.searchsorted(at, at[end] - 2 * SEGMENT))

    def _postings(self, at: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """The dense bands of some shared q-grams, each paired with all its places in the benchmark."""
        count = self.first[place + 1] - self.first[place]
        posting = np.repeat(self.first[place] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return self._dense(self.owner[posting], self.offset[posting], np.repeat(at, count), size)

    def _shared(self, data: np.ndarray) -> np.ndarray:
        """Positions of q-grams that the benchmark may hold, where enough of them stand close together."""
        hits = []
        for start in range(0, len(data) - Q + 1, SLICE):
            codes = _grams(data[start:start + SLICE + Q - 1])
            hits.append(start + np.flatnonzero(self.bitmap[codes * _MIX >> np.uint64(64 - BITMAP_BITS)]))
        at = np.concatenate(hits)
        least = max(1, int(self.needed.min()))
        if len(at) < least:
            return at[:0]
        dense = at[least - 1:] - at[:len(at) - least + 1] <= SEGMENT + SEGMENT // CHARS_PER_EDIT
        cover = np.zeros(len(at) + 1, np.int64)
        cover[:len(dense)] += dense
        cover[least:least + len(dense)] -= dense
        return at[np.cumsum(cover[:-1]) > 0]

    def _dense(self, owner: np.ndarray, offset: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """Passages that share enough q-grams with the text in one band of diagonals.

        Gives the item, the first and last start of passages that share the same
        first q-gram, the band's first diagonal, and the q-grams that the last shares.
        Bands overlap by half.
        """
        longest = int(self.sizes.max())
        band, rest = np.divmod(at - offset + longest, BAND)
        again = rest < BAND // 2
        bands, span = (size + longest) // BAND + 1, longest + SEGMENT
        codes = np.unique(np.concatenate([(owner * bands + band) * span + offset,
                                          (owner[again] * bands + band[again] - 1) * span + offset[again]]))
        first = np.arange(len(codes))
        enough = first + self.needed[codes // span // bands] - 1
        first = first[enough < len(codes)]
        first = first[codes[enough[first]] - codes[first] <= SEGMENT - Q]
        key, offset = np.divmod(codes[first], span)
        owner, band = np.divmod(key, bands)
        before = np.where(first > 0, codes[first - 1] - key * span, -1)
        start = np.maximum(np.maximum(before + 1, codes[enough[first]] - key * span - (SEGMENT - Q)), 0)
        last = np.minimum(offset, np.maximum(self.sizes[owner] - SEGMENT, 0))
        shared = np.searchsorted(codes, key * span + last + SEGMENT - Q, side="right") - first
        real = start <= last
        return owner[real], start[real], last[real], band[real] * BAND - longest, shared[real]

    def _align(self, data: np.ndarray, owner: np.ndarray, begin: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Edit distance of each passage, by its item and start, to the text along its band."""
        sizes = np.minimum(self.sizes[owner], SEGMENT)
        edits = np.empty(len(owner), np.int64)
        column = np.arange(2 * BAND + 1 + BAND // 2)
        steps = column.astype(np.int16)
        for size in np.unique(sizes):
            of_size = np.flatnonzero(sizes == size)
            for some in np.array_split(of_size, -(-len(of_size) // 4096)):
                pattern = self.data[(self.starts[owner[some]] + begin[some])[:, None] + np.arange(size)]
                start = low[some] + begin[some] - BAND // 2
                text = data[np.clip(start[:, None] + np.arange(size + len(column)), 0, len(data) - 1)]
                cost = np.zeros((len(some), len(column)), np.int16)
                for i in range(size):
                    match = cost + (text[:, i:i + len(column)] != pattern[:, i:i + 1])
                    match[:, :-1] = np.minimum(match[:, :-1], cost[:, 1:] + 1)
                    cost = np.minimum.accumulate(match - steps, axis=1) + steps
                edits[some] = cost.min(axis=1)
        return edits


#: Diagonals in a band; neighbouring bands share half, which is at least the edit budget of a passage.
BAND = 2 * (SEGMENT // CHARS_PER_EDIT + 1)


def passage_indexes(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[PassageIndex]:
    """Indexes of the whole benchmark, each over about ``BLOCK_BYTES`` of text.

    The benchmark is a stated query set: documents are searched for one block
    after another, so no index that goes to the executors outgrows the block.
    """
    rows = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(text).cast("string").cast("binary").alias("text"))
    rows = rows.where("item is not null and text is not null")
    total = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    return [PassageIndex.build([(r.item, bytes(r.text)) for r in
                                rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()])
            for b in range(blocks)]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits): each document with a passage of a benchmark item, from its whole text.

    A passage counts if any 80 bytes of the item (or all of a shorter item) stand in
    the document with at most one edit in 13; items under 32 bytes, word for word. ``edits`` is the fewest over such
    passages. Null texts hold nothing.
    """
    ship_code()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def searcher(index: PassageIndex):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    text, item, edits = index.search(texts_of(part.column("text")))
                    yield pa.record_batch([part.column("doc_id").take(pa.array(text)), pa.array(item), pa.array(edits)],
                                          ["doc_id", "item_id", "edits"])
        return search

    found = [rows.mapInArrow(searcher(index), "doc_id long, item_id long, edits long")
             for index in passage_indexes(benchmark)]
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    return hits


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, columns unchanged, without a passage of the benchmark."""
    for index in passage_indexes(benchmark):
        def clean(texts: list[bytes], index: PassageIndex = index) -> np.ndarray:
            mask = np.ones(len(texts), bool)
            mask[index.search(texts)[0]] = False
            return mask
        docs = keep_rows(docs, "text", clean)
    return docs

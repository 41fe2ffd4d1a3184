"""Language-model scores by online logistic context mixing.

A text is read as lower-case words, each followed by a space, and an end mark, and each
byte as a few binary decisions. Hashed contexts (the bytes before, the word so far) predict
every decision from counts over the whole training corpus. A logistic mixer combines the
predictions with weights chosen by how much the contexts have seen, and each document
refines these weights as it is read. The probability of a word is the mean of what the
bytes say and of its share of all training words.

The contexts of a byte never reach beyond its word and the four bytes before it. The texts
that the weights are fitted to are read many times, so they are first counted as a table of
such pieces; all other texts are read as they stand.
The context tables have a fixed size and go to every task. What is known about single
words grows with the corpus; it stays in a table that is joined.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import LOWER, fold, table, text_slices, word_hashes
from stockyard.session import new_workspace

_END = 10
_SPACE = 32
_REACH = 8
_BEFORE = 4
_SLICE = 1 << 15
_HASHED = 3
_SEGMENTS = 32
_END_WORD = np.uint64(0x9E3779B97F4A7C15)


def spell(text: str | None) -> bytes:
    """A text as it is scored: lower-case words, each with a space behind it, then the end mark."""
    return b" ".join([*(text or "").encode().translate(LOWER).split(), b"\n"])


@dataclass(frozen=True)
class Code:
    """For each byte after each other byte, the binary decisions that single it out."""

    length: np.ndarray
    start: np.ndarray
    node: np.ndarray
    bit: np.ndarray


def make_code(pairs: np.ndarray) -> Code:
    """Huffman codes from a 256 x 256 table of how often a byte follows another."""
    length, start, nodes, bits, at = np.zeros((256, 256), np.int64), np.zeros((256, 256), np.int64), [], [], 0
    overall = pairs.sum(0) / max(pairs.sum(), 1) + 1e-7
    for before in range(256):
        order = count()
        heap = [(float(w), next(order), s) for s, w in enumerate(pairs[before] + overall)]
        heapq.heapify(heap)
        while len(heap) > 1:
            a, b = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (a[0] + b[0], next(order), (a[2], b[2])))
        inner, todo = count(before * 256), [(heap[0][2], [], [])]
        while todo:
            tree, path, taken = todo.pop()
            if isinstance(tree, int):
                length[before, tree], start[before, tree] = len(path), at
                nodes += path
                bits += taken
                at += len(path)
            else:
                here = next(inner)
                todo += [(tree[0], [*path, here], [*taken, 0]), (tree[1], [*path, here], [*taken, 1])]
    return Code(length.ravel(), start.ravel(), np.array(nodes, np.uint32), np.array(bits, np.int8))


def _slices(spelled: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spelled texts in slices of bounded size: bytes, the positions to score, and their texts.

    The first ``_REACH`` bytes of each text are what stands before it; they are not scored.
    """
    parts, rows, size = [], [], 0

    def pack() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(parts), np.uint8)
        lengths = np.array([len(p) for p in parts])
        inside = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths) >= _REACH
        return data, np.flatnonzero(inside), np.repeat(rows, lengths)[inside]

    for row, data in enumerate(spelled):
        for lo in range(_REACH, len(data), _SLICE):
            parts.append(data[lo - _REACH : lo + _SLICE])
            rows.append(row)
            size += len(parts[-1])
            if size >= _SLICE:
                yield pack()
                parts, rows, size = [], [], 0
    if parts:
        yield pack()


def _contexts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the hashed contexts see before each byte from ``_REACH`` on: two bytes, four bytes, and the word so far."""
    b, n = data.astype(np.uint32), len(data)
    back = [b[_REACH - k : n - k] for k in range(_REACH)]
    word, inside = np.zeros(n - _REACH, np.uint32), np.ones(n - _REACH, bool)
    for k in range(1, _REACH):
        inside &= back[k] > _SPACE
        word *= np.uint32(0x2C1B3C6D)
        word += back[k] * inside
    two = back[2] + np.uint32(0x51ED270B)
    four = (back[2] | back[3] << 8 | back[4] << 16) * np.uint32(0x85EBCA6B) + np.uint32(0x1234567)
    return two, four, word * np.uint32(0xC2B2AE35) + np.uint32(0x7654321)


def _pick(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values[at]`` for positions known to lie inside, which spares their check."""
    return values.take(at, mode="clip")


def _paths(pair: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the decisions of byte pairs stand in the code, which pair each belongs to, and their number per pair."""
    length = _pick(code.length, pair)
    owner = np.repeat(np.arange(len(pair)), length)
    path = _pick(_pick(code.start, pair) - (np.cumsum(length) - length), owner)
    path += np.arange(len(path))
    return path, owner, length


def _pairs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    return _pick(data, at - 1).astype(np.int64) * 256 + _pick(data, at)


def _decisions(data: np.ndarray, at: np.ndarray, code: Code, slot_bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """The bits of the bytes at ``at``: bit, tree node, slot per hashed context, and number of bits per byte."""
    path, byte, length = _paths(_pairs(data, at), code)
    node, seen = _pick(code.node, path), _pick(at - _REACH, byte)
    mixed = node * np.uint32(0x9E3779B1)
    slots = []
    for context in _contexts(data):
        h = _pick(context * np.uint32(0x27D4EB2F), seen)
        h ^= mixed
        h *= np.uint32(0x165667B1)
        h ^= h >> 15
        h *= np.uint32(0x2545F491)
        h >>= np.uint32(32 - slot_bits)
        slots.append(h)
    return _pick(code.bit, path), node, slots, length


@dataclass(frozen=True)
class Mixer:
    """The code, each context's predictions and confidence, and the weights per confidence."""

    code: Code
    slot_bits: int
    tables: list[np.ndarray]
    weights: np.ndarray
    rate: float = 2.0
    block: int = 1024


def _predictions(counts: np.ndarray) -> np.ndarray:
    """Counts of 0 and 1 per slot as a scaled log-odds with the confidence in the lowest two bits."""
    zeros, ones = counts[0].astype(np.float64), counts[1].astype(np.float64)
    odds = np.clip(np.log((ones + 0.2) / (zeros + 0.2)), -15, 15)
    return (np.round(odds * 256).astype(np.int16) & ~3) | np.digitize(zeros + ones, [1, 4, 30]).astype(np.int16)


def _inputs(node: np.ndarray, slots: list[np.ndarray], tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The log-odds of each context, and the weight set that their confidences choose."""
    found = [_pick(t, i) for t, i in zip(tables, [node, *slots], strict=True)]
    gate = (found[1] & 3) + 4 * (found[2] & 3) + 16 * (found[3] & 3)
    return [f.astype(np.float32) / 256 for f in found], gate


def token_logs(spelled: list[bytes], model: Mixer, n_tokens: int) -> np.ndarray:
    """The log10 probability of every word and end mark of spelled texts, in reading order.

    Within a text, the weights move along the mean gradient of the decisions read so
    far, block by block, so each decision is predicted from what came before it only.
    """
    total, token = np.zeros(n_tokens), 0
    carried, seen, last = np.zeros(4), 0, -1
    for data, at, row in _slices(b"\n" * _REACH + s for s in spelled):
        bit, node, slots, length = _decisions(data, at, model.code, model.slot_bits)
        inputs, gate = _inputs(node, slots, model.tables)
        sign, weights = (2 * bit - 1).astype(np.float32), model.weights.take(gate, 0)
        mixed = sum(x * weights[:, k] for k, x in enumerate(inputs))
        error = sign / (1 + np.exp(np.clip(mixed * sign, -30, 30)))
        begin = np.cumsum(length) - length
        heads = begin[np.flatnonzero(np.diff(row, prepend=-1))]
        cuts = np.concatenate([np.arange(a, b, model.block) for a, b in zip(heads, [*heads[1:], len(bit)])])
        sizes = np.diff(cuts, append=len(bit))
        slopes = np.stack([np.add.reduceat((error * x).astype(np.float64), cuts) for x in inputs], 1)
        begins = np.searchsorted(cuts, heads)
        before, read = np.cumsum(slopes, 0) - slopes, np.cumsum(sizes) - sizes
        counts = np.diff(begins, append=len(cuts))
        before -= np.repeat(before[begins], counts, 0)
        read = read - np.repeat(read[begins], counts)
        if row[0] == last:
            before[: counts[0]] += carried
            read[: counts[0]] += seen
        carried, seen, last = before[-1] + slopes[-1], int(read[-1] + sizes[-1]), row[-1]
        moves = (model.rate * before / (read + 4 * model.block)[:, None]).astype(np.float32)
        refined = mixed + sum(x * np.repeat(moves[:, k], sizes) for k, x in enumerate(inputs))
        cost = np.log(1 + np.exp(np.clip(-refined * sign, -30, 30)).astype(np.float64))
        ends = np.flatnonzero(_ends_token(_pick(data, at)))
        sums = np.add.reduceat(cost, begin[np.concatenate([[0], ends[ends < len(at) - 1] + 1])])
        total[token : token + len(sums)] -= sums
        token += len(ends)
    return total / np.log(10)


def _ends_token(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | (data == _END)


def pieces_of(texts: pa.Array) -> Counter:
    """How often each word occurs behind each four bytes; both and the byte behind the word are the key."""
    seen: Counter = Counter()
    for text in texts.to_pylist():
        data = b"\n" * _BEFORE + spell(text)
        ends = (np.flatnonzero(_ends_token(np.frombuffer(data, np.uint8)[_BEFORE:])) + _BEFORE + 1).tolist()
        seen.update([data[start - _BEFORE : end] for start, end in zip([_BEFORE, *ends], ends)])
    return seen


def count_pieces(docs: DataFrame, apart: Column) -> DataFrame:
    """``piece``, its ``times`` in all texts of ``docs``, and how many of them lie in the rows ``apart``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (True, False):
                for texts in text_slices(batch["text"].filter(pc.equal(batch["apart"], part))):
                    seen = pieces_of(texts)
                    times = pa.array(list(seen.values()), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), times, times if part else pa.array(np.zeros(len(seen), np.int64))], ["piece", "times", "apart"])

    found = docs.select("text", apart.alias("apart")).mapInArrow(tally, "piece binary, times long, apart long")
    return found.groupBy("piece").agg(F.sum("times").alias("times"), F.sum("apart").alias("apart"))


def spelled_texts(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` as one long piece, with the columns of ``count_pieces`` and no row set apart."""

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array([b"\n" * _BEFORE + spell(t) for t in texts.to_pylist()], pa.binary())], ["piece"])

    return docs.select("text").mapInArrow(spelled, "piece binary").select("piece", F.lit(1).cast("long").alias("times"), F.lit(0).cast("long").alias("apart"))


def _read_pieces(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of counted pieces in slices, with the positions to score and how often each counts."""
    done = 0
    for pieces in text_slices(batch["piece"]):
        lead = b"\n" * (_REACH - _BEFORE)
        data = np.frombuffer(lead + lead.join(pieces.to_pylist()), np.uint8)
        sizes = pc.binary_length(pieces).to_numpy() + len(lead)
        heads, times = np.cumsum(sizes) - sizes, batch["times"][done : done + len(pieces)].to_numpy()
        inside = np.ones(len(data), bool)
        for k in range(_REACH):
            inside[heads + k] = False
        for lo in range(0, len(data), _SLICE):
            at, first = np.flatnonzero(inside[lo : lo + _SLICE]), max(lo - _REACH, 0)
            if len(at):
                a, b = np.searchsorted(heads, [lo, lo + _SLICE])
                row = np.repeat(np.arange(a - 1, b), np.diff(heads[a:b] - lo, prepend=0, append=min(_SLICE, len(data) - lo)))
                yield data[first : lo + _SLICE], at + (lo - first), times[row[at]]
        done += len(pieces)


def learn_code(pieces: DataFrame) -> Code:
    """The code for the byte pairs of all ``pieces``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << 16)
        for batch in batches:
            for data, at, times in _read_pieces(batch):
                sums += np.bincount(_pairs(data, at), times, 1 << 16)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], ["pair", "times"])

    pairs = np.zeros(1 << 16)
    for pair, times in pieces.mapInArrow(tally, "pair long, times double").groupBy("pair").agg(F.sum("times")).collect():
        pairs[pair] = times
    return make_code(pairs.reshape(256, 256))


def count_decisions(pieces: DataFrame, code: Code, slot_bits: int) -> DataFrame:
    """How often 0 and 1 followed at every tree node and slot in all ``pieces`` (``piece``, ``times``).

    Each task adds up its own tables and sends them on in compressed segments.
    """
    sizes = _table_sizes(slot_bits)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, pairs = [np.zeros(2 * n, np.uint64) for n in sizes], np.zeros(1 << 16, np.uint64)
        for batch in batches:
            for data, at, times in _read_pieces(batch):
                bit, _, slots, length = _decisions(data, at, code, slot_bits)
                times = times.astype(np.uint64)
                np.add.at(pairs, _pairs(data, at), times)
                times = np.repeat(times, length)
                for total, i in zip(sums[1:], slots, strict=True):
                    place = i.astype(np.int64)
                    place *= 2
                    place += bit
                    np.add.at(total, place, times)
        path, pair, _ = _paths(np.arange(1 << 16), code)  # tree nodes depend on the byte pair alone
        np.add.at(sums[0], code.node[path].astype(np.int64) * 2 + code.bit[path], pairs[pair])
        pack = zstandard.ZstdCompressor(level=1).compress
        for i, segment in enumerate(s for total in sums for s in np.split(total, _SEGMENTS)):
            if segment.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "counts": [pack(segment.tobytes())]})

    return pieces.select("piece", "times").mapInArrow(tally, "segment int, counts binary")


def _table_sizes(slot_bits: int) -> list[int]:
    return [1 << 16, *[1 << slot_bits] * _HASHED]


def learn_tables(counts: DataFrame, slot_bits: int) -> list[np.ndarray]:
    """Predictions of every tree node and slot from counted decisions, added up segment by segment, one batch at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, packed in zip(batch["segment"].to_pylist(), batch["counts"]):
                part = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint64)
                sums[i] = sums[i] + part if i in sums else part
        for i, total in sums.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "table": [_predictions(total.reshape(-1, 2).T).tobytes()]})

    tables = counts.repartition(_SEGMENTS, "segment").mapInArrow(add, "segment int, table binary")
    whole = [np.zeros((_SEGMENTS, n // _SEGMENTS), np.int16) for n in _table_sizes(slot_bits)]
    for r in tables.toLocalIterator():
        whole[r["segment"] // _SEGMENTS][r["segment"] % _SEGMENTS] = np.frombuffer(r["table"], np.int16)
    return [t.ravel() for t in whole]


def learn_weights(pieces: DataFrame, code: Code, slot_bits: int, tables: list[np.ndarray], *, steps: int = 12, ridge: float = 20.0) -> np.ndarray:
    """Mixing weights for each gate by Newton steps of the logistic loss over all ``pieces``, drawn towards equal shares.

    Tasks add up the loss, its slopes and its curvatures for each step. A step that raises a
    gate's loss is halved, and the steps end once the weights hardly move. Weights are rounded,
    so they do not depend on the order of these sums.
    """
    n = 1 + _HASHED
    prior = np.full(n, 0.35)
    weights, learned = np.tile(prior, (64, 1)), pieces.sparkSession.sparkContext.broadcast(tables)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((64, n + n * n + 1))
        for batch in batches:
            for data, at, times in _read_pieces(batch):
                bit, node, slots, length = _decisions(data, at, code, slot_bits)
                (x, gate), t = _inputs(node, slots, learned.value), np.repeat(times, length)
                order, sizes = np.argsort(gate, kind="stable"), np.bincount(gate, minlength=64)
                x, t, bit = np.stack([_pick(v, order) for v in x]).astype(np.float64), _pick(t, order), _pick(bit, order)
                ends = np.cumsum(sizes)
                parts = [(g, slice(ends[g] - sizes[g], ends[g])) for g in np.flatnonzero(sizes)]
                mixed = np.clip(np.concatenate([weights[g] @ x[:, part] for g, part in parts]), -30, 30)
                p = 1 / (1 + np.exp(-mixed))
                error, bent, loss = t * (bit - p), t * p * (1 - p) * x, -t * np.log(np.where(bit, p, 1 - p))
                for g, part in parts:
                    sums[g, :n] += x[:, part] @ error[part]
                    sums[g, n:-1] += (bent[:, part] @ x[:, part].T).ravel()
                    sums[g, -1] += loss[part].sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    best, least = weights, np.full(64, np.inf)
    for _ in range(steps):
        sums = np.zeros(64 * (n + n * n + 1))
        for place, total in pieces.select("piece", "times").mapInArrow(tally, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
            sums[place] = total
        slopes, curves, loss = np.split(sums.reshape(64, -1), [n, n + n * n], axis=1)
        bend = curves.reshape(64, n, n) + ridge * np.eye(n)
        loss = loss[:, 0] + ridge / 2 * ((weights - prior) ** 2).sum(1)
        lower = loss <= least * (1 + 1e-9)
        best, least = np.where(lower[:, None], weights, best), np.minimum(loss, least)
        step = np.linalg.solve(bend, (slopes - ridge * (weights - prior))[:, :, None])[:, :, 0]
        weights = np.where(lower[:, None], np.clip(weights + step, -2, 3), (best + weights) / 2)
        if np.abs(weights - best).max() < 0.01:
            best = weights
            break
    learned.unpersist()
    return best.round(4).astype(np.float32)


def fit(pieces: DataFrame, *, slot_bits: int = 22) -> Mixer:
    """Learn from all ``pieces`` of a corpus, as ``count_pieces`` and ``spelled_texts`` return them.

    The mixing weights are fitted to all pieces of the rows set apart, as the counts of the
    other rows predict them. After that, the rows set apart are added to the counts.
    """
    code, path = learn_code(pieces), new_workspace(pieces.sparkSession, "decisions") + "/counts"
    others = pieces.select("piece", (F.col("times") - F.col("apart")).alias("times")).where("times > 0")
    apart = pieces.where("apart > 0").select("piece", F.col("apart").alias("times"))
    count_decisions(others, code, slot_bits).write.parquet(path)
    counts = pieces.sparkSession.read.schema("segment int, counts binary").parquet(path)
    weights = learn_weights(apart, code, slot_bits, learn_tables(counts, slot_bits))
    return Mixer(code, slot_bits, learn_tables(counts.union(count_decisions(apart, code, slot_bits)), slot_bits), weights)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of each text followed by its end mark, and the text of each."""
    words, at = word_hashes(texts, marks=True)
    return np.insert(words, at[1:], _END_WORD).view(np.int64), np.repeat(np.arange(len(texts)), np.diff(at) + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``count`` over all texts, with an end mark for each text."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(_tokens(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "count"])

    return docs.select("text").mapInArrow(tally, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score(docs: DataFrame, training: DataFrame, *, frequent_words: int = 1 << 18, word_share: float = 0.2, **options: int) -> DataFrame:
    """Word statistics and the scores of every row of ``docs``, learned from ``training`` (both ``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (words
    alone, with half a count added to each), ``score`` (context mixing), both as log10
    probabilities, and ``bits_per_byte`` of the latter. ``word_share`` is the weight of a
    word's own frequency beside its bytes. The counts of the ``frequent_words`` most frequent
    words go to every task; all other words are joined with their counts. A null text counts
    as empty, which is the end mark alone. Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    workspace = new_workspace(spark, "language-model")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{workspace}/{name}")
        return spark.read.parquet(f"{workspace}/{name}")

    apart = F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(16)) == 0
    pieces = spelled_texts(training.where(~apart)).union(count_pieces(training.where(apart), F.lit(True)))
    model = spark.sparkContext.broadcast(fit(saved(pieces, "pieces"), **options))
    counts = saved(word_counts(training), "words")
    n, v = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("count"), "word").limit(frequent_words).toPandas().sort_values("word")
    common = spark.sparkContext.broadcast((top["word"].to_numpy(np.int64), top["count"].to_numpy(np.float64)))
    own, bytewise = float(np.log10(word_share / max(n, 1))), float(np.log10(1 - word_share))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common.value
        for batch in batches:
            at = 0
            for texts in text_slices(batch["text"]):
                words, row = _tokens(texts)
                spelled = [spell(t) for t in texts.to_pylist()]
                logs = token_logs(spelled, model.value, len(words)) + bytewise
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = known[place] == words if len(known) else np.zeros(len(words), bool)
                base = np.log10(times[place[hit]] + 0.5)
                mixed = np.logaddexp2((np.log10(times[place[hit]]) + own) / np.log10(2), logs[hit] / np.log10(2)) * np.log10(2)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=len(texts)))])
                rare = pa.StructArray.from_arrays([pa.array(words[~hit]), pa.array(logs[~hit])], ["word", "log"])
                sums = [np.bincount(row, minlength=len(texts)), np.bincount(row[hit], minlength=len(texts)), *(np.bincount(row[hit], x, len(texts)).astype(float) for x in (base, mixed))]
                size = [len(s) for s in spelled]
                columns = [batch["doc_id"][at : at + len(texts)], *map(pa.array, [*sums, size]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_common", "base", "mixed", "size", "rare"])
                at += len(texts)

    schema = "doc_id long, n_tokens long, n_common long, base double, mixed double, size long, rare array<struct<word: long, log: double>>"
    found = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()), "read")
    alone = F.log10("count") + own
    higher, lower = F.greatest(alone, "log"), F.least(alone, "log")
    looked_up = (
        found.select("row", F.inline("rare")).join(counts, "word", "left").groupBy("row").agg(
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("more_base"),
            F.sum(F.when(F.col("count").isNull(), F.col("log")).otherwise(higher + F.log10(1 + F.pow(F.lit(10.0), lower - higher)))).alias("more_mixed"),
            F.count("count").alias("n_more"),
        )
    )
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(n + 0.5 * (v + 1))))
    mixed = F.col("mixed") + F.coalesce("more_mixed", F.lit(0.0))
    return found.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_more", F.lit(0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        base.alias("base_score"), mixed.alias("score"), (-mixed * float(np.log2(10)) / F.col("size")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learned from the four fifths not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 1
    scored = score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])

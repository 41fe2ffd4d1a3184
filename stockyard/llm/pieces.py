"""Tokens of a merge-type SentencePiece vocabulary, with seeded merge dropout.

Encoding joins neighbouring pieces of a word in the order of the vocabulary's scores. With
dropout, a keyed hash decides for each candidate merge of a text whether it is skipped. A
word is thus cut anew at each place where it stands, the same text always gets the same
tokens under the same key, and every segmentation decodes to exactly the text.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import mix, table

#: No piece reaches from Latin letters into other characters, or past a line end; spaces only lead a piece.
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_CHUNK = re.compile(f" *[{_LATIN}]+| *[^ \\n{_LATIN}]+| +|\\n")
_LONG = 64
_NEVER = float("inf")
#: By vocabulary, the tokens of chunks met before and how many merges follow the last skipped one.
#: A chunk is kept with the numbers of merges before each skipped one; a Python worker keeps all from task to task.
_KNOWN: dict[int, dict[tuple, tuple[list[int], int]]] = {}
_MASK = (1 << 64) - 1
_MANY = 1 << 62
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Vocabulary:
    """The pieces by text (white space written as a space) with id and merge rank, and all ids as bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    spelled: list[bytes]
    first_byte: int
    name: int


def _crosses(piece: str) -> bool:
    """Whether a piece could not be made inside one chunk."""
    return len(_CHUNK.findall(piece)) > 1


def load(path: str | None = None) -> Vocabulary:
    """Read a merge-type model with byte fallback; by default the one in the folder TOKENIZER_DIR names."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids, ranks, spelled = {}, {}, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(piece.encode())
            ids[piece], ranks[piece] = i, -model.get_score(i)
            if _crosses(piece):
                raise ValueError(f"piece {piece!r} reaches over a word boundary; the words cannot be merged one by one")
    return Vocabulary(ids, ranks, spelled, model.piece_to_id("<0x00>"), xxhash.xxh64_intdigest(model.serialized_model_proto()))


def _gaps(key: int, dropout: float) -> Iterator[int]:
    """How many candidate merges of a text are made before each skipped one.

    The gaps between events of the chance ``dropout`` are drawn from a hash of the key and
    a running number, which costs one draw for each skipped merge instead of one for each merge.
    """
    if dropout <= 0:
        yield from repeat(_MANY)
    for start in count(0, 512):
        h = mix(mix(np.arange(start, start + 512, dtype=np.uint64) * _STEP + np.uint64(key & _MASK)))
        chance = ((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        yield from (np.log(chance) / math.log(max(1 - dropout, 1e-300))).astype(np.int64).tolist()


def _merge_short(chunk: str, words: Vocabulary, left: int, gaps: Iterator[int]) -> tuple[list[str], int]:
    """Pieces of a short chunk: the agenda is a plain list with the rank of each neighbour pair.

    ``left`` merges are made before the next one is skipped; what is left of them is returned too.
    """
    parts, rank = list(chunk), words.ranks.get
    agenda = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
    while agenda:
        best = min(agenda)
        if best == _NEVER:
            break
        i = agenda.index(best)
        if not left:
            left = next(gaps)
            agenda[i] = _NEVER
            continue
        left -= 1
        both = parts[i] + parts[i + 1]
        parts[i : i + 2] = [both]
        del agenda[i]
        if i:
            agenda[i - 1] = rank(parts[i - 1] + both, _NEVER)
        if i < len(agenda):
            agenda[i] = rank(both + parts[i + 1], _NEVER)
    return parts, left


def _merge_long(chunk: str, words: Vocabulary, left: int, gaps: Iterator[int]) -> tuple[list[str], int]:
    """Pieces of a chunk of any length: the agenda is a heap of candidate merges, best rank first."""
    parts: list[str | None] = list(chunk)
    end = len(parts)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    ranks, agenda = words.ranks, []
    for i in range(end - 1):
        both = parts[i] + parts[i + 1]
        if both in ranks:
            agenda.append((ranks[both], i, both))
    heapq.heapify(agenda)
    while agenda:
        _, i, both = heapq.heappop(agenda)
        j = after[i] if parts[i] is not None else end
        if j >= end or len(parts[i]) + len(parts[j]) != len(both) or parts[i] + parts[j] != both:
            continue
        if not left:
            left = next(gaps)
            continue
        left -= 1
        parts[i], parts[j] = both, None
        after[i] = k = after[j]
        if k < end:
            before[k] = i
            if (more := both + parts[k]) in ranks:
                heapq.heappush(agenda, (ranks[more], i, more))
        if (k := before[i]) >= 0 and (more := parts[k] + both) in ranks:
            heapq.heappush(agenda, (ranks[more], k, more))
    return [part for part in parts if part is not None], left


def _tokens(parts: list[str], words: Vocabulary) -> list[int]:
    """Ids of pieces; a character outside the vocabulary becomes its UTF-8 bytes."""
    try:
        return [words.ids[part] for part in parts]
    except KeyError:
        return [i for part in parts for i in ([words.ids[part]] if part in words.ids else [words.first_byte + b for b in part.encode()])]


def encode(text: str, words: Vocabulary, key: int = 0, dropout: float = 0.0) -> list[int]:
    """Token ids of a text; without dropout the plain segmentation."""
    if not text:
        return []
    known, gaps = _KNOWN.setdefault(words.name, {}), _gaps(key, dropout)
    left, tokens = next(gaps), []
    for chunk in _CHUNK.findall(" " + text):
        if len(chunk) > _LONG:
            parts, left = _merge_long(chunk, words, left, gaps)
            tokens += _tokens(parts, words)
            continue
        way: tuple = (chunk,)
        while (found := known.get(way)) and left < found[1]:
            way += (left,)
            left = next(gaps)
        if found:
            left -= found[1]
            tokens += found[0]
            continue
        ahead = chain(way[1:], (left,), gaps)
        parts, after = _merge_short(chunk, words, next(ahead), ahead)
        merges, new = len(chunk) - len(parts) - sum(way[1:]), _tokens(parts, words)
        if merges < left:
            if len(known) >= 400_000:
                known.clear()
            known[way] = new, merges
        left = after
        tokens += new
    return tokens


def decode(tokens: list[int], words: Vocabulary) -> str:
    """The text of a list of token ids."""
    spelled = words.spelled
    return b"".join([spelled[i] for i in tokens]).decode(errors="replace")[1:]


def tokens_of(text: Column, doc_id: Column, words: Vocabulary, *, dropout: float = 0.1, seed: int = 0) -> Column:
    """Struct of the ``tokens`` of a text and of ``restored``, whether decoding them gives the text again.

    Both are null for a null text; an empty text has no tokens. The document's id and
    ``seed`` make the key of the dropout hash.
    """

    @F.arrow_udf("tokens array<int>, restored boolean")
    def encoded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        tokens, ends, restored = [], [0], []
        for text, key in zip(texts.to_pylist(), keys.to_pylist()):
            found = encode(text, words, key, dropout) if text else []
            tokens.append(np.array(found, np.int32))
            ends.append(ends[-1] + len(found))
            restored.append(None if text is None else decode(found, words) == text)
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*tokens, np.zeros(0, np.int32)]), mask=texts.is_null())
        return pa.StructArray.from_arrays([lists, pa.array(restored, pa.bool_())], ["tokens", "restored"])

    return encoded(text, F.xxhash64(doc_id, F.lit(seed)))


def text_of(tokens: Column, words: Vocabulary) -> Column:
    """The text that a list of token ids stands for."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([None if x is None else decode(x, words) for x in lists.to_pylist()], pa.string())

    return decoded(tokens)


def tokenize(docs: DataFrame, words: Vocabulary, **options: float) -> DataFrame:
    """``doc_id``, ``tokens``, ``n_tokens`` and ``restored`` of every document."""
    coded = docs.select("doc_id", tokens_of(F.col("text"), F.col("doc_id"), words, **options).alias("coded"))
    return coded.select("doc_id", "coded.tokens", F.size("coded.tokens").alias("n_tokens"), "coded.restored")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document under merge dropout."""
    return tokenize(table(spark, folder, "documents"), load())

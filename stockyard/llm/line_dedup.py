"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its shingles of five words. Two lines are copies if the Jaccard
similarity of their sets reaches 80 percent. The join looks at few shingles of each line:
sorted by rarity, two similar sets must share one among their first ones (prefix filter),
at places that leave room for enough common shingles (positional filter), their sizes must
be close (length filter), and so must their sketches of 128 bits (bitmap filter). Lines that
pass are compared exactly, and a line that matches an earlier one is removed. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import table
from stockyard.session import new_workspace

_BUCKETS = 1 << 16
_HASH_BITS = 56
#: A side of a join with up to so many rows of two or three numbers, about 100 MB, is sent to all tasks; a longer one is shuffled.
_SENT_ROWS = 2_000_000
_WORDS = 1 << 21


def _lines(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n"))).toDF("doc_id", "line_no", "line")


def _words(line: str) -> Column:
    """The words of a line; other white space is replaced only where there is any, as that is slow."""
    spaces = reduce(or_, [F.contains(F.col(line), F.lit(c)) for c in "\t\r\x0b\f"])
    plain = F.when(spaces, F.translate(line, "\t\r\x0b\f", "    ")).otherwise(F.col(line))
    return F.array_remove(F.split(plain, " "), "")


def _shingled(lines: DataFrame, width: int, rarity: Column | None = None) -> DataFrame:
    """``doc_id``, ``line_no`` and ``shingles``: the distinct hashes of ``width`` neighbouring words, null for shorter lines.

    With ``rarity``, the hashes start with the magnitude of their first word, so they sort by it.
    """
    words = lines.select("doc_id", "line_no", F.transform(_words("line"), lambda w: F.xxhash64(w)).alias("words"))

    def shingle(i: Column) -> Column:
        hashed = F.xxhash64(*[F.get("words", i + k) for k in range(width)])
        if rarity is None:
            return hashed
        magnitude = F.get(rarity, F.get("words", i).bitwiseAND(_BUCKETS - 1).cast("int"))
        return magnitude.bitwiseOR(F.shiftrightunsigned(hashed, 64 - _HASH_BITS))

    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - width), shingle)
    return words.select("doc_id", "line_no", F.when(F.size("words") >= width, F.array_distinct(hashes)).alias("shingles"))


def _rarity(lines: DataFrame) -> Column:
    """A list with the magnitude of each hash bucket's number of words, in the bits above a shingle's hash.

    No shingle is more frequent than its first word, and words are counted much faster.
    """
    bucket = F.xxhash64("word").bitwiseAND(_BUCKETS - 1).alias("bucket")
    counts = {r["bucket"]: r["count"] for r in lines.select(F.explode(_words("line")).alias("word")).groupBy(bucket).count().collect()}
    return F.split(F.lit(",".join(str(counts.get(b, 0).bit_length() << _HASH_BITS) for b in range(_BUCKETS))), ",").cast("array<bigint>")


def _sketch(shingles: str) -> list[Column]:
    """128 bits that say whether an odd number of a line's shingles fall on them.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    none, bit = F.lit(0).cast("long"), lambda value, x: F.call_function("shiftleft", value, x.bitwiseAND(63).cast("int"))
    every = F.aggregate(shingles, none, lambda found, x: found.bitwiseXOR(bit(F.lit(1).cast("long"), x)))
    half = F.aggregate(shingles, none, lambda found, x: found.bitwiseXOR(bit(F.shiftright(x, 6).bitwiseAND(1), x)))
    return [half.alias("half"), every.alias("every")]


def _prefixes(lines: DataFrame, width: int, percent: int) -> DataFrame:
    """Each line's set as a hash, its size, its sketch and its rarest shingles, enough to meet every similar line.

    Of the shingles in ``prefix`` only 32 bits are kept. Different ones that then look equal
    add a candidate at most, which the comparison of full sets rejects. Lines of fewer than
    ``width`` words have no set; their size is null.
    """
    ordered = _shingled(lines, width, _rarity(lines)).select("doc_id", "line_no", F.sort_array("shingles").alias("ordered"))
    size = F.size("ordered")
    prefix = F.slice("ordered", 1, (size - F.ceil(size * percent / 100) + 1).cast("int"))
    short = F.transform(prefix, lambda x: F.shiftright(F.shiftleft(x, 32), 32).cast("int"))
    return ordered.select("doc_id", "line_no", F.xxhash64("ordered").alias("line_set"), F.when(F.col("ordered").isNotNull(), size).alias("size"), *_sketch("ordered"), short.alias("prefix"))


def _candidates(later: DataFrame, earlier: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a posting, in order, and pass the length, positional and bitmap filters."""
    a, b = later.alias("a"), earlier.alias("b")
    col = lambda name: (F.col(f"a.{name}"), F.col(f"b.{name}"))
    (doc_a, doc_b), (line_a, line_b), (size_a, size_b), (at_a, at_b) = map(col, ["doc_id", "line_no", "size", "at"])
    ordered = (doc_b < doc_a) | ((doc_b == doc_a) & (line_b < line_a))
    close = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    room = (100 + percent) * F.least(size_a - at_a, size_b - at_b) >= percent * (size_a + size_b)
    half, every = (F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in ("half", "every"))
    alike = (100 + percent) * (F.bit_count(half) + F.bit_count(half.bitwiseXOR(every))) <= (100 - percent) * (size_a + size_b)
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & ordered & close & room & alike)
    return pairs.select(doc_a.alias("doc_a"), line_a.alias("line_a"), doc_b.alias("doc_b"), line_b.alias("line_b")).distinct()


def _sharing(postings: DataFrame, shared: DataFrame) -> DataFrame:
    """The postings of ``shared`` shingles, with what is known about these.

    If these are too many to send to all tasks, one bit for each is sent, by the lower 27 bits of the
    shingle. It sorts out most other postings before the rest is shuffled to meet the whole list.
    """
    if shared.count() <= _SENT_ROWS:
        return postings.join(F.broadcast(shared), "shingle")
    word, place = F.shiftright("shingle", 6).bitwiseAND(_WORDS - 1), F.col("shingle").bitwiseAND(63)
    bits = shared.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("bits"))
    likely = postings.join(F.broadcast(bits), (word == F.col("word")) & (F.getbit("bits", place) == 1), "left_semi")
    return likely.join(shared, "shingle")


class _Saved:
    """Writes intermediate tables of one run into a new shared folder, where they are compact and outlive executors."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.count = spark, new_workspace(spark, "lines"), 0

    def __call__(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)


def _verified(pairs: DataFrame, docs: DataFrame, width: int, percent: int, saved: _Saved) -> DataFrame:
    """The later line of each pair whose lines are similar, by their full sets."""
    pairs = saved(pairs)
    wanted = saved(pairs.select(F.col("doc_a").alias("doc_id"), F.col("line_a").alias("line_no")).union(pairs.select("doc_b", "line_b")).distinct())
    few = wanted.count() <= _SENT_ROWS
    sets = saved(_shingled(_lines(docs).join(F.broadcast(wanted) if few else wanted, ["doc_id", "line_no"]), width))
    both = pairs.join(sets.toDF("doc_a", "line_a", "a"), ["doc_a", "line_a"]).join(sets.toDF("doc_b", "line_b", "b"), ["doc_b", "line_b"])
    common = F.size(F.array_intersect("a", "b"))
    similar = both.where((100 + percent) * common >= percent * (F.size("a") + F.size("b")))
    return similar.select(F.col("doc_a").alias("doc_id"), F.col("line_a").alias("line_no")).distinct()


def repeated_lines(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``line_no`` (from 0) of every line that matches an earlier line.

    Earlier means a smaller ``doc_id``, or a smaller number in the same document. Lines
    of fewer than ``width`` words are never removed. Later lines with an equal set are found
    first and take no further part. Where many different lines share a shingle, each is
    compared with those of the earliest document there; only lines that this leaves open
    are compared with all earlier ones.
    """
    saved, place = _Saved(docs.sparkSession), ["doc_id", "line_no"]
    lines = saved(_prefixes(_lines(docs), width, percent)).where("size IS NOT NULL")
    sets = lines.groupBy("line_set").agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(lines.join(sets, "line_set").where(F.struct(*place) != F.col("first")).select(*place))
    few = copies.count() <= _SENT_ROWS
    firsts = lines.drop("line_set").join(F.broadcast(copies) if few else copies, place, "left_anti")
    firsts = firsts if few else saved(firsts)
    postings = firsts.select(*place, "size", "half", "every", F.posexplode("prefix")).withColumnsRenamed({"pos": "at", "col": "shingle"})
    shared = saved(postings.groupBy("shingle").agg(F.count("*").alias("members"), F.min("doc_id").alias("leader")).where("members > 1"))
    members = saved(_sharing(postings, shared))
    settled = saved(_verified(_candidates(members, members.where("doc_id = leader"), percent), docs, width, percent, saved))
    still_open = members.where("members > 2").join(settled, place, "left_anti")
    others = members.where("members > 2 AND doc_id > leader")
    return copies.union(settled).union(_verified(_candidates(still_open, others, percent), docs, width, percent, saved)).distinct()


def remove_repeated(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with all their columns and ``text`` without its repeated lines.

    Every document stays, also one that keeps no line: its text is then empty. Nulls stay null.
    """
    gone = repeated_lines(docs.select("doc_id", "text"), width=width, percent=percent)
    word, bit = F.floor(F.col("line_no") / 64).cast("int"), F.expr("shiftleft(1L, line_no % 64)")
    words = gone.groupBy("doc_id", word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    packed = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    gone = words.groupBy(F.col("doc_id").alias("_id")).agg(packed.alias("_bits"), F.max("word").alias("_last"))
    # One bit for each line, in a list without gaps, so that looking up a line takes the same time in a text of any length.
    gone = gone.select("_id", F.transform(F.sequence(F.lit(0), "_last"), lambda w: F.coalesce(F.element_at("_bits", w), F.lit(0).cast("long"))).alias("_gone"))
    removed = lambda i: F.coalesce(F.get(gone["_gone"], F.shiftright(i, 6)), F.lit(0).cast("long")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 64)) != 0
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda _, i: ~removed(i)), "\n")
    text = F.when(gone["_gone"].isNull(), docs["text"]).otherwise(kept)
    joined = docs.join(gone, docs["doc_id"] == gone["_id"], "left")
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return remove_repeated(table(spark, folder, "documents").select("doc_id", "text"))

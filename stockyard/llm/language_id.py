"""Language identification by compression.

A text compresses best against a dictionary of its own language. For each language the
operator keeps a zstandard raw-content dictionary made of sample texts, encodes every
text with each of them and picks the language with the smallest total size. Where the
sizes lie close together the decision is marked as not accepted.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.text import fold, table

UNDETERMINED = "und"

_NOISE = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Sample text per language, and how texts are compared with it."""

    samples: dict[str, bytes]
    level: int = 3
    piece_chars: int = 4000
    margin: float = 0.02


def _letters(text: str) -> str:
    """Lower-case letters with single spaces: what tells languages apart."""
    return _NOISE.sub(" ", text.lower())


def fit(
    docs: DataFrame, *, texts_per_language: int = 400, dictionary_bytes: int = 100_000, max_languages: int = 200,
    **options: object,
) -> LanguageModel:
    """Learn one dictionary per value of ``lang`` from ``docs`` (``text``, ``lang``).

    At most ``texts_per_language`` distinct texts of each of the ``max_languages`` most
    frequent languages are used, chosen by a hash of the text, so the sample is bounded
    and the same on every run. Rows without text or language are ignored.
    """
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    keys = known.select("lang", F.xxhash64("text").alias("key"))
    common = [r["lang"] for r in keys.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()]
    ranked = keys.where(F.col("lang").isin(common)).distinct().withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
    chosen = ranked.where(F.col("n") <= texts_per_language).drop("n")
    share = 4 * dictionary_bytes // texts_per_language
    sample = (
        known.withColumn("key", F.xxhash64("text"))
        .join(F.broadcast(chosen), ["lang", "key"])
        .groupBy("lang", "key")
        .agg(F.min(F.substring("text", 1, share)).alias("text"))
        .orderBy("lang", "key")
        .collect()
    )
    parts: dict[str, list[str]] = {}
    for row in sample:
        parts.setdefault(row["lang"], []).append(_letters(row["text"]))
    return LanguageModel({k: " ".join(v).encode()[-dictionary_bytes:] for k, v in sorted(parts.items())}, **options)


class _Judge:
    """Compressors of one Python worker."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.coders, self.grams = model, {}, {}
        for lang, sample in model.samples.items():
            data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            options = zstandard.ZstdCompressionParameters.from_level(
                model.level, window_log=17, min_match=4, strategy=zstandard.STRATEGY_LAZY,
                write_content_size=False, write_checksum=False, write_dict_id=False,
            )
            data.precompute_compress(compression_params=options)
            self.coders[lang] = zstandard.ZstdCompressor(dict_data=data, compression_params=options)
            words = f" {sample.decode(errors='ignore')} "
            counts = pd.Series([words[i : i + 3] for i in range(len(words) - 2)]).value_counts()
            self.grams[lang] = (counts / counts.sum()).to_dict()

    def sizes(self, text: str) -> dict[str, float]:
        step = self.model.piece_chars
        pieces = [text[i : i + step].encode() for i in range(0, len(text), step)]
        return {lang: sum(len(coder.compress(p)) for p in pieces) for lang, coder in self.coders.items()}

    def surprise(self, text: str, lang: str) -> float:
        """How unusual the letter triples of a text are in a language; decides between equal sizes."""
        padded = f" {text.strip()} "
        return -sum(math.log2(self.grams[lang].get(padded[i : i + 3], 0) + 1e-6) for i in range(len(padded) - 2))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.coders or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        text = _letters(text)
        sizes = self.sizes(text)
        least = min(sizes.values())
        equal = [lang for lang, size in sizes.items() if size == least]
        best = min(equal, key=lambda lang: self.surprise(text, lang)) if len(equal) > 1 else equal[0]
        others = [size for lang, size in sizes.items() if lang != best]
        weights = sum(math.exp2(max(-60.0, (least - size) / 2)) for size in others)
        apart = not others or min(others) - least >= self.model.margin * least
        return best, 1 / (1 + weights), apart


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` (the best language), ``score`` (0 to 1) and ``accepted``.

    ``lang`` is ``und`` with score 0 for a null text and for one without letters.
    ``accepted`` is false for those and where the runner-up needs less than ``margin``
    more bytes than the best language. Long texts are encoded whole, piece by piece.
    """
    made: list[_Judge] = []

    @F.pandas_udf("lang string, score double, accepted boolean")
    def judged(texts: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(_Judge(model))
        return pd.DataFrame([made[0](t) for t in texts], columns=["lang", "score", "accepted"])

    return judged(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")

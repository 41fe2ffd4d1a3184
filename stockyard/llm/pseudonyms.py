"""Pseudonyms for personal data that keep the format of each value.

Card numbers, phone numbers, IPv4 addresses, dates and e-mail addresses are found in a
text and validated. Each is replaced by a value of the same format through a keyed
Feistel permutation: under one key equal values get equal pseudonyms in all documents and
different values different ones, so records stay linked without showing the person.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.text import table

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])"
DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
PHONE = r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
#: Card numbers in their usual groups, also inside a longer row of numbers.
USUAL_CARD = r"[0-9]{13,19}|(?:[3-6][0-9]|2[2-7])[0-9]{2}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})"
#: A whole row of numbers that may hold cards; it ends before a value of another kind.
NUMBERS = rf"(?<![0-9])[0-9](?:(?![ -](?:{ADDRESS}|{DATE}|{PHONE}))[ -]?[0-9]){{12,}}+"
FOUND = f"{EMAIL}|(?=[0-9+(])(?:{ADDRESS}|{DATE}|{PHONE}|{NUMBERS})"

#: Dates from 1901 to 2099 are 108 x 673 days.
_FIRST_DAY, _DAYS = "1901-01-01", (108, 673)
_ROUNDS = 8


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _permute(values: Column, radices: Column, key: str) -> Column:
    """Permute a list of numbers, each staying below its radix.

    The numbers at even and at odd places take turns: one half is shifted by a keyed
    hash of the other, which can be undone, so different lists stay different.
    """

    def turn(state: Column, turn_no: Column) -> Column:
        other = F.concat_ws(",", F.transform(F.filter(state, lambda _, i: i % 2 != turn_no % 2), lambda x: x.cast("string")))
        salt = F.concat_ws("|", F.lit(key), turn_no.cast("string"), F.size(state).cast("string"), other)

        def shift(known: Column) -> Column:
            def shifted(x: Column, i: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", known, i.cast("string")), 256)
                moved = F.pmod(x + F.conv(F.substring(digest, 1, 12), 16, 10).cast("long"), F.get(radices, i).cast("long"))
                return F.when(i % 2 == turn_no % 2, moved).otherwise(x)

            return F.transform(state, shifted)

        return _let(salt, shift)

    return F.aggregate(F.array(*[F.lit(r) for r in range(_ROUNDS)]), values.cast("array<bigint>"), turn)


def _letters_and_digits(value: Column, key: str) -> Column:
    """Permute the letters and digits of a value; case and all other characters stay."""

    def base(c: Column) -> Column:
        return F.when(c <= "9", 48).when(c <= "Z", 65).otherwise(97)

    def written(marks: Column) -> Column:
        codes = F.transform(marks, lambda c: F.ascii(c) - base(c))
        sizes = F.transform(marks, lambda c: F.when(c <= "9", 10).otherwise(26))
        moved = _let(sizes, lambda radices: _permute(codes, radices, key))
        return F.zip_with(marks, moved, lambda c, x: F.char(base(c) + x))

    def laid_back(text: Column) -> Column:
        gaps = F.split(text, "[A-Za-z0-9]", -1)
        marks = _let(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]"), F.lit(0)), written)
        return F.concat_ws("", F.zip_with(gaps, marks, lambda gap, c: F.concat(gap, F.coalesce(c, F.lit("")))))

    return _let(value, laid_back)


def _check_digit(number: Column) -> Column:
    """The Luhn digit that completes a number; separators do not count."""
    digits = F.reverse(F.regexp_extract_all(number, F.lit("[0-9]"), F.lit(0)))
    doubled = F.transform(digits, lambda c, i: c.cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(doubled, F.lit(0), lambda s, x: s + F.when(x > 9, x - 9).otherwise(x))
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    return _let(_letters_and_digits(F.regexp_replace(value, "[0-9]$", ""), key), lambda head: F.concat(head, _check_digit(head)))


def _cards(numbers: Column, key: str) -> Column:
    """A row of numbers with its valid cards replaced, and how many there are.

    Cards in their usual groups come first, so that a short number beside a card does not
    hide it; then any other grouping.
    """
    usual = F.regexp_extract_all(numbers, F.lit(f"(?<![0-9])(?=({USUAL_CARD})(?![0-9]))[0-9]"), F.lit(1))
    cards = F.filter(
        F.concat(usual, F.regexp_extract_all(numbers, F.lit(CARD), F.lit(0))), lambda c: F.right(c, F.lit(1)) == _check_digit(F.regexp_replace(c, "[0-9]$", ""))
    )

    def replace(done: Column, card: Column) -> Column:
        at = F.position(card, done["text"])
        return F.when(at > 0, F.struct(F.overlay(done["text"], _card(card, key), at).alias("text"), (done["n"] + 1).alias("n"))).otherwise(done)

    return F.aggregate(cards, F.struct(numbers.alias("text"), F.lit(0).alias("n")), replace, lambda done: F.when(done["n"] > 0, done))


def _date(value: Column, key: str) -> Column:
    def moved(day: Column) -> Column:
        halves = F.array(F.floor(day / _DAYS[1]), (day % _DAYS[1]).cast("long"))
        number = _let(_permute(halves, F.array(*map(F.lit, _DAYS)), key), lambda x: F.get(x, F.lit(0)) * _DAYS[1] + F.get(x, F.lit(1)))
        return F.when(day >= 0, F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), number.cast("int")), "yyyy-MM-dd"))

    return _let(F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")), moved)


def _address(value: Column, key: str) -> Column:
    return F.concat_ws(".", F.transform(_permute(F.split(value, r"\."), F.array_repeat(F.lit(256), 4), key), lambda x: x.cast("string")))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}[ .-]?", 0)
    return F.concat(country, _letters_and_digits(F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]?", ""), key))


def _email(value: Column, key: str) -> Column:
    name = _letters_and_digits(F.lower(F.substring_index(value, "@", 1)), key)
    return F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))


_KINDS: list[tuple[str, str, Callable[[Column, str], Column]]] = [("email", EMAIL, _email), ("address", ADDRESS, _address), ("date", DATE, _date), ("phone", PHONE, _phone)]


def _replacement(value: Column, key: str) -> Column:
    """The new ``text`` of one found value and the number ``n`` of pseudonyms in it; null if nothing in it is valid."""
    chosen = F
    for kind, pattern, write in _KINDS:
        new = _let(write(value, f"{key}|{kind}"), lambda x: F.when(x.isNotNull(), F.struct(x.alias("text"), F.lit(1).alias("n"))))
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), new)
    return chosen.when(value.rlike(f"^(?:{NUMBERS})$"), _cards(value, f"{key}|card"))


def pseudonym_of(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if the value is not valid."""
    return _replacement(value, key)["text"]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms, and ``n_replaced`` for every document.

    A value is replaced if it is valid: a card number by its check digit, a date by the
    calendar (1901 to 2099), an address by its octets. Other digits stay as they are. A
    null text stays null with 0 replacements.
    """
    likely = F.col("text").rlike("[0-9@]")
    found = docs.select("doc_id", "text", F.when(likely, F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))).alias("found"))
    some = F.coalesce(F.size("found") > 0, F.lit(False))
    swapped = F.transform("found", lambda v: F.struct(v.alias("old"), _replacement(v, key).alias("new")))
    found = found.withColumn("swapped", F.when(some, swapped))
    parts = F.zip_with(F.split("text", FOUND, -1), "swapped", lambda gap, v: F.concat(gap, F.coalesce(v["new"]["text"], v["old"], F.lit(""))))
    replaced = F.aggregate("swapped", F.lit(0), lambda n, v: n + F.coalesce(v["new"]["n"], F.lit(0)))
    return found.select("doc_id", F.when(some, F.concat_ws("", parts)).otherwise(F.col("text")).alias("text"), F.when(some, replaced).otherwise(0).alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    Whoever knows the key can undo the pseudonyms. It comes from the caller or from the
    setting ``spark.stockyard.pseudonymKey``; without either, this call draws a new one, so
    values stay linked within its result only.
    """
    key = key or spark.conf.get("spark.stockyard.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonymize(table(spark, folder, "documents"), key)

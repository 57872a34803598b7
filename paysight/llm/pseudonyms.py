"""Format-preserving pseudonyms for personal values in texts.

A keyed Feistel network permutes the values of each format among themselves: a card
number with a right check digit becomes another one, a date another date.  Equal
values get equal pseudonyms in every document, also where blanks, hyphens, brackets
or capitals differ, and different ones stay different.

=========  ====================================================  =====================
kind       what counts                                           what stays
=========  ====================================================  =====================
mail       ``name@host.domain``                                  host, other letters than a-z
date       ``2024-02-29``, 1900 to 2100                          -
address    four numbers up to 255                                -
card       13 to 19 digits, plain or in groups, check digit      grouping
           right
phone      ten digits in groups, or ``+`` and 11 to 15 digits    all but ten digits
secret     32 to 64 hexadecimal digits assigned to a key,        -
           password, secret or token
=========  ====================================================  =====================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
ADDRESS = r"[0-9]{1,3}(?:[.][0-9]{1,3}){3}"
CARD = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
PHONE = r"(?:[+]1[ .-]?)?(?:[(][0-9]{3}[)] ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[+][0-9]{11,15}"
SECRET = r"(?=[0-9A-Fa-f]{32})(?<=(?i:key|password|secret|token)[\"' ]{0,2}[=:][\"' ]{0,2})[0-9A-Fa-f]{32,64}"
FOUND = f"{MAIL}|(?<![0-9A-Za-z.])(?:{DATE}|{ADDRESS}|{CARD}|{PHONE}|{SECRET})(?![0-9A-Za-z])"
ROUNDS = 8
#: Numbers that one digest moves, by four hexadecimal digits each.
DIGEST_NUMBERS = 32
#: Dates are permuted within 270 times 271 days from the first one.
FIRST_DAY, DAY_SIDES = "1900-01-01", (270, 271)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _permuted(numbers: Column, sizes: Column, kind: str, key: str) -> Column:
    """An array of numbers below ``sizes``, permuted; each round adds a keyed hash of one half to the other."""

    def step(now: Column, turn: Column, sizes: Column) -> Column:
        first, half = turn % 2 == 0, F.floor(F.size(now) / 2).cast("int")
        other = F.when(first, F.slice(now, half + 1, F.size(now))).otherwise(F.slice(now, F.lit(1), half))
        hashed = [F.lit(key), F.lit(kind), turn.cast("string"), F.array_join(sizes, ","), F.array_join(other, ",")]

        def add(digests: Column) -> Column:
            def moved(number: Column, i: Column) -> Column:
                place = F.when(first, i).otherwise(i - half)
                own = F.get(digests, F.floor(place / DIGEST_NUMBERS).cast("int"))
                more = F.conv(F.substring(own, place % DIGEST_NUMBERS * 4 + 1, F.lit(4)), 16, 10).cast("long")
                return F.when((i < half) == first, F.pmod(number + more, F.get(sizes, i))).otherwise(number)

            return F.transform(now, moved)

        def digests(seed: Column) -> Column:
            """The seed and, for longer halves, further digests drawn from it."""
            more = F.filter(F.sequence(F.lit(0), F.floor(F.size(now) / 2 / DIGEST_NUMBERS).cast("int")), lambda i: i > 0)
            return F.concat(F.array(seed), F.transform(more, lambda i: F.sha2(F.concat_ws("|", F.lit(key), seed, i), 512)))

        return _with(_with(F.sha2(F.concat_ws("|", *hashed), 512), digests), add)

    turns = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return _with(sizes, lambda each: F.aggregate(turns, numbers, lambda now, turn: step(now, turn, each)))


def _characters(text: Column, symbols: str, kind: str, key: str) -> Column:
    """Permute the characters of ``text``, digits among digits and letters among the letters of ``symbols``."""
    letters = len(symbols) - 10
    plain = F.regexp_replace(text, f"[^{symbols}]", "")
    characters = F.filter(F.split(plain, ""), lambda c: c != "")
    digit = lambda c: c.between("0", "9")
    if kind == "secret":  # digits and letters are alike in hexadecimal numbers
        numbers = F.transform(characters, lambda c: F.conv(c, 16, 10).cast("long"))
        sizes = F.transform(characters, lambda c: F.lit(16).cast("long"))
        return F.array_join(F.transform(_permuted(numbers, sizes, kind, key), lambda n: F.lower(F.hex(n))), "")
    numbers = F.transform(characters, lambda c: (F.ascii(c) - F.when(digit(c), 48).otherwise(97)).cast("long"))
    sizes = F.transform(characters, lambda c: F.when(digit(c), 10).otherwise(max(letters, 1)).cast("long"))
    back = lambda n, size: F.when(size == 10, n.cast("string")).otherwise(F.char(n + 97))
    return F.array_join(F.zip_with(_permuted(numbers, sizes, kind, key), sizes, back), "")


def _laid_out(new: Column, value: Column, symbols: str) -> Column:
    """The characters of ``new`` in the places, and the case, of those of ``value`` that are in ``symbols``."""

    def fill(places: Column) -> Column:
        changes = lambda p: p["old"].rlike(f"(?i)^[{symbols}]$")
        cased = lambda p, c: F.when(p["old"].rlike("[A-Z]"), F.upper(c)).otherwise(c)
        put = F.zip_with(
            F.filter(places, changes), F.split(new, ""), lambda p, c: F.struct(p["at"].alias("at"), cased(p, c).alias("old"))
        )
        return F.concat(put, F.filter(places, lambda p: ~changes(p)))

    places = F.transform(F.split(value, ""), lambda c, i: F.struct(i.alias("at"), c.alias("old")))
    return F.array_join(F.transform(F.array_sort(_with(places, fill)), lambda p: p["old"]), "")


DIGITS, HEXADECIMAL, ALPHANUMERIC = "0123456789", "0123456789abcdef", "0123456789abcdefghijklmnopqrstuvwxyz"


def _mail(value: Column, key: str) -> Column:
    name = F.substring_index(value, "@", 1)
    new = _with(_characters(F.lower(name), ALPHANUMERIC, "mail", key), lambda n: _laid_out(n, name, ALPHANUMERIC))
    return F.concat(new, F.substring(value, F.length(name) + 1, F.length(value)))


def _date(value: Column, key: str) -> Column:
    start, (a, b) = F.lit(FIRST_DAY).cast("date"), DAY_SIDES
    day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), start).cast("long")
    sizes = F.array(F.lit(a).cast("long"), F.lit(b).cast("long"))
    new = _with(
        _permuted(F.array(F.floor(day / b), day % b), sizes, "date", key),
        lambda n: F.date_add(start, (F.get(n, F.lit(0)) * b + F.get(n, F.lit(1))).cast("int")).cast("string"),
    )
    return F.when(day.between(0, a * b - 1), new).otherwise(value)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, "[.]"), lambda x: x.cast("long"))
    sizes = F.transform(parts, lambda x: F.lit(256).cast("long"))
    new = F.array_join(_permuted(parts, sizes, "address", key), ".")
    return F.when(F.forall(parts, lambda x: x < 256), new).otherwise(value)


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = _characters(F.substring(digits, F.lit(1), F.length(digits) - 1), DIGITS, "card", key)
    checked = lambda b: F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string")))
    valid = lambda b: F.get(F.filter(checked(b), lambda c: F.call_function("luhn_check", c)), F.lit(0))
    new = _with(_with(body, valid), lambda n: _laid_out(n, value, DIGITS))
    return F.when(F.call_function("luhn_check", digits), new).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    area = F.substring(digits, F.lit(1), F.length(digits) - 10)
    new = F.concat(area, _characters(F.substring(digits, F.length(digits) - 9, F.lit(10)), DIGITS, "phone", key))
    return _with(new, lambda n: _laid_out(n, value, DIGITS))


def _secret(value: Column, key: str) -> Column:
    new = _characters(F.lower(value), HEXADECIMAL, "secret", key)
    return F.when(value == F.upper(value), F.upper(new)).otherwise(new)


def pseudonym(value: Column, key: str) -> Column:
    """Another value of the same format; values that are not valid in their format stay."""
    return (
        F.when(value.contains("@"), _mail(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
        .otherwise(_secret(value, key))
    )


def pseudonymized(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the whole text with pseudonyms, and ``n_found``, the values replaced.

    A null text counts as empty; repeated rows and null ids are treated like others;
    other columns are ignored.  The name in a mail address of a single letter or digit
    may by chance stay as it is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    old = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))
    both = F.transform(old, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    found = docs.select(F.col(id_col).alias("id"), text.alias("body"), both.alias("found"))
    new = F.concat(F.col("found.new"), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split("body", FOUND, -1), new, lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter("found", lambda v: v["old"] != v["new"]))
    whole = F.when(F.size("found") > 0, joined).otherwise(F.col("body"))
    return found.select(F.col("id").alias(id_col), whole.alias("text"), changed.alias("n_found"))

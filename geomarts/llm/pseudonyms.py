"""Pseudonyms for personal data that keep format and links.

Card numbers, phone numbers, IP addresses, dates, e-mail names and hexadecimal secrets are
replaced by values of the same format through a keyed Feistel permutation: equal values get
equal pseudonyms in all documents, different ones stay different, and without the key nobody
can tell the original. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
_OTHERS = "|".join([EMAIL, ADDRESS, DATE, PHONE, SECRET])
# Neighbouring numbers, up to the next private value of another kind; the cards among them are found by their check digit.
NUMBERS = rf"(?<!\d)\d(?:\d|[ -](?!{_OTHERS})\d){{12,}}+"
PRIVATE = f"{_OTHERS}|{NUMBERS}"
# The groupings of card numbers. Each match is empty with the card in group 1, so that overlapping ones are found too.
CARD = r"(?<!\d)(?=(\d{13,19}(?!\d)|\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5}|\d{3}\2\d{3}\2\d{3})(?!\d)|\d{8}[ -]\d{8}(?!\d)|\d{6}[ -]\d{13}(?!\d)))"
LONG_CARD = r"(?<!\d)(?=(\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{3}(?!\d)))"

_DIGITS, _HEX = "0123456789", "0123456789abcdef"
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROUNDS = 6
# The calendar repeats after 400 years: 189 * 773 days.
_CYCLE = (189, 773)


def _number(key: str, i: Column, other: Column) -> Column:
    """A keyed pseudo-random number below 2 to the 60 for one round."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), other.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """Keyed permutation of the pairs below ``sizes``; a struct of ``l`` and ``r``."""
    first = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(s: Column, i: Column) -> Column:
        turned_left = F.struct(((s["l"] + _number(key, i, s["r"])) % sizes[0]).alias("l"), s["r"].alias("r"))
        turned_right = F.struct(s["l"].alias("l"), ((s["r"] + _number(key, i, s["l"])) % sizes[1]).alias("r"))
        return F.when(i % 2 == 0, turned_left).otherwise(turned_right)

    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), first, step)


def permute_text(text: Column, key: str, alphabets: tuple[str, ...]) -> Column:
    """Keyed permutation of the texts of one length; characters move within their alphabet, others stay."""
    half = F.floor(F.length(text) / 2).cast("int")
    first = F.struct(F.substring(text, F.lit(1), half).alias("l"), F.substring(text, half + 1, F.length(text)).alias("r"))

    def turned(part: Column, other: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), F.length(part).cast("string"), other), 512)

        def moved(c: Column, at: Column) -> Column:
            by = F.conv(F.substring(digest, (at % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            result = c
            for alphabet in alphabets:
                place = F.instr(F.lit(alphabet), c)
                result = F.when((c != "") & (place > 0), F.substring(F.lit(alphabet), (place - 1 + by) % len(alphabet) + 1, F.lit(1))).otherwise(result)
            return result

        return F.array_join(F.transform(F.split(part, ""), moved), "")

    def step(s: Column, i: Column) -> Column:
        turned_left = F.struct(turned(s["l"], s["r"], i).alias("l"), s["r"].alias("r"))
        turned_right = F.struct(s["l"].alias("l"), turned(s["r"], s["l"], i).alias("r"))
        return F.when(i % 2 == 0, turned_left).otherwise(turned_right)

    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), first, step, lambda s: F.concat(s["l"], s["r"]))


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string; every second digit from the end counts double, from the last if ``doubled`` is 0."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda c, i: F.when(i % 2 == doubled, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.coalesce(F.try_to_number(c, F.lit("9")), F.lit(0)).cast("int") + 1)).otherwise(
            F.coalesce(F.try_to_number(c, F.lit("9")), F.lit(0)).cast("int")
        ),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _with_digits(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by those of ``digits``."""
    filled = F.aggregate(
        F.split(pattern, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: F.when(
            c.rlike("^[0-9]$"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
    )
    return filled["text"]


def _with_new_cards(numbers: Column, key: str) -> Column:
    """Neighbouring numbers with pseudonyms for the cards among them.

    Usual groupings come first, so a card keeps its pseudonym beside an expiry date or a
    security code; if there is none, all the numbers together may be one card.
    """
    digits = lambda value: F.regexp_replace(value, "[^0-9]", "")

    def replaced(text: Column, card: Column) -> Column:
        body = permute_text(F.substring(digits(card), F.lit(1), F.length(digits(card)) - 1), key, (_DIGITS,))
        new = F.concat(body, ((10 - _luhn_sum(body, 0) % 10) % 10).cast("string"))
        return F.regexp_replace(text, F.concat(F.lit(r"(?<!\d)"), card, F.lit(r"(?!\d)")), _with_digits(card, new))

    whole = F.when(F.length(digits(numbers)) <= 19, F.array(numbers)).otherwise(F.array().cast("array<string>"))
    grouped = [F.regexp_extract_all(numbers, F.lit(shape), F.lit(1)) for shape in (CARD, LONG_CARD)]
    cards = F.filter(F.concat(*grouped, whole), lambda c: _luhn_sum(digits(c), 1) % 10 == 0)
    return F.aggregate(F.array_distinct(cards), numbers, replaced)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one private value; numbers that fail their check stay as they are."""
    digits = F.regexp_replace(value, "[^0-9]", "")

    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    address = permute_pair(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (65536, 65536), key)
    octets = [F.floor(address["l"] / 256), address["l"] % 256, F.floor(address["r"] / 256), address["r"] % 256]

    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1600-01-01").cast("date"))
    cycle, place = F.floor(day / (_CYCLE[0] * _CYCLE[1])), day % (_CYCLE[0] * _CYCLE[1])
    moved = permute_pair(F.floor(place / _CYCLE[1]), place % _CYCLE[1], _CYCLE, key)
    new_day = cycle * (_CYCLE[0] * _CYCLE[1]) + moved["l"] * _CYCLE[1] + moved["r"]
    date = F.date_format(F.date_add(F.lit("1600-01-01").cast("date"), new_day.cast("int")), "yyyy-MM-dd")

    # One secret in upper and in lower case gets one pseudonym, in the case of the original.
    hidden = permute_text(F.lower(value), key, (_HEX,))
    secret = F.zip_with(
        F.split(value, ""), F.split(hidden, ""), lambda old, new: F.when(old.rlike("[A-F]") | (value == F.upper(value)), F.upper(new)).otherwise(new)
    )

    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (
        F.when(value.contains("@"), F.concat_ws("@", permute_text(name, key, (_DIGITS, _LOWER, _UPPER)), host))
        .when(value.rlike(f"^(?:{ADDRESS})$"), F.concat_ws(".", *(o.cast("string") for o in octets)))
        .when(value.rlike(f"^(?:{DATE})$"), F.coalesce(date, value))
        .when(value.rlike(f"^(?:{PHONE})$"), _with_digits(value, permute_text(digits, key, (_DIGITS,))))
        .when(value.rlike(f"^(?:{SECRET})$"), F.array_join(secret, ""))
        .otherwise(_with_new_cards(value, key))
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with every private value in ``column`` replaced by its pseudonym.

    All rows and other columns stay as they are, nulls, empty texts and repeated rows
    included. Card numbers must pass the Luhn check, addresses and dates must be possible;
    other numbers are left alone. Texts without a digit or an at sign are not searched.
    """
    text = F.col(column)
    values = F.transform(F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)), lambda v: pseudonym(v, key))
    joined = F.array_join(F.zip_with(F.split(text, PRIVATE, -1), values, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike("[0-9@]"), joined).otherwise(text))

"""Format-preserving pseudonyms for personal data in texts.

Card numbers, social security numbers, phone numbers, network addresses and
dates are permuted within their own format by a keyed Feistel network: a number
stays a number of the same length and layout, a date stays a date, a check digit
stays valid. Numbers with a wrong check digit and impossible dates are no
personal data and stay as they are. Equal
values get equal pseudonyms in every document and different values different
ones, so records stay linked. Everything is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"  # possessive, as Java's stack overflows on long hosts else
YEAR, MONTH, DAY = "(?:19|20)[0-9]{2}", "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12][0-9]|3[01])"
DATE = rf"(?<![0-9.-])(?:{YEAR}-{MONTH}-{DAY}|{DAY}\.{MONTH}\.{YEAR})(?![0-9])"
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
ADDRESS = rf"(?<![0-9.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?[0-9])"
PHONE = r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
#: A country code and seven digits or more in groups.
ABROAD = r"(?<![0-9A-Za-z])\+[1-9][0-9]{0,2}(?=(?:[ .-]?[0-9]){7,14}(?![0-9]))(?:[ .-][0-9]{2,10}){1,5}(?![ .-]?[0-9]|[A-Za-z])"
SOCIAL = r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])"
CARD = r"(?<![0-9A-Za-z])(?:4[0-9]{12}|[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])"
#: A match is of the first kind whose pattern fits it whole.
KINDS = {"email": EMAIL, "date": DATE, "address": ADDRESS, "phone": PHONE, "abroad": ABROAD, "social": SOCIAL, "card": CARD}
PERSONAL = "|".join(KINDS.values())
#: Every kind has an @ or seven characters of digits and their separators; most texts have neither and pass at once.
HINT = "@|[0-9][0-9.() -]{5,}[0-9]"

#: Dates move within this many days from the first one, up to November 2101.
FIRST_DAY, DAYS = "1900-01-01", (256, 288)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def feistel(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, domain: str) -> Column:
    """A keyed permutation of pairs with ``left`` below ``sizes[0]`` and ``right`` below ``sizes[1]``.

    Returns a struct of ``a`` and ``b`` with the same bounds.
    """
    sizes = [s if isinstance(s, Column) else F.lit(s) for s in sizes]

    def turn(state: Column, i: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(domain), i.cast("string"), *(s.cast("string") for s in sizes), state["b"].cast("string"))
        added = F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 1, sizes[0]).otherwise(sizes[1]).cast("long")
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(added, size), size).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted_digits(digits: Column, key: str, domain: str) -> Column:
    """Another string of as many digits, 2 to 36; different strings stay different."""
    count = F.length(digits)
    half = F.floor(count / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    mixed = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), (power(half), power(count - half)), key, domain)
    return _once(mixed, lambda m: F.concat(F.lpad(m["a"].cast("string"), half, "0"),
                                           F.lpad(m["b"].cast("string"), count - half, "0")))


def refilled(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits``, in order; null without new digits."""
    between = F.split(layout, "[0-9]", -1)
    return _once(digits, lambda new: F.when(new.isNotNull(), F.array_join(
        F.transform(between, lambda gap, i: F.concat(gap, F.substr(new, i + 1, F.lit(1)))), "")))


def luhn_sum(payload: Column) -> Column:
    """The sum modulo 10 that a check digit after ``payload`` must complete to 10."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(payload, F.length(payload) - i + 1, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 0, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add) % 10


def _card(value: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        payload, check = F.substr(digits, F.lit(1), F.length(digits) - 1), F.substr(digits, F.length(digits), F.lit(1)).cast("int")
        valid = (check + luhn_sum(payload)) % 10 == 0
        return F.when(valid, _once(permuted_digits(payload, key, "card"), lambda new: F.concat(
            new, F.pmod(-luhn_sum(new), F.lit(10)).cast("string"))))

    return refilled(value, _once(F.regexp_replace(value, "[^0-9]", ""), renumbered))


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    own = F.substr(value, F.length(country) + 1)
    new = _once(F.regexp_replace(own, "[^0-9]", ""), lambda digits: permuted_digits(digits, key, "phone"))
    return F.concat(country, refilled(own, new))


def _social(value: Column, key: str) -> Column:
    return refilled(value, permuted_digits(F.translate(value, "-", ""), key, "social"))


def _address(value: Column, key: str) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    new = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), (1 << 16, 1 << 16), key, "address")
    byte = lambda half, shift: F.shiftright(half, shift).bitwiseAND(F.lit(255)).cast("string")
    return _once(new, lambda n: F.concat_ws(".", byte(n["a"], 8), byte(n["a"], 0), byte(n["b"], 8), byte(n["b"], 0)))


def _date(value: Column, key: str) -> Column:
    layouts = ("yyyy-MM-dd", "dd.MM.yyyy")
    day = F.datediff(F.coalesce(*(F.try_to_date(value, layout) for layout in layouts)), F.lit(FIRST_DAY).cast("date"))
    new = feistel(F.floor(day / DAYS[1]), day % DAYS[1], DAYS, key, "date")
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _once(new, lambda n: (n["a"] * DAYS[1] + n["b"]).cast("int")))
    return F.when(value.contains("-"), F.date_format(moved, layouts[0])).otherwise(F.date_format(moved, layouts[1]))


def _email(value: Column, key: str) -> Column:
    tag = lambda part, domain: F.sha2(F.concat_ws("|", F.lit(key), F.lit(domain), F.lower(part)), 256)
    return F.concat(F.lit("u"), F.substring(tag(value, "email"), 1, 16), F.lit("@h"),
                    F.substring(tag(F.split_part(value, F.lit("@"), F.lit(2)), "host"), 1, 12), F.lit(".invalid"))


def kind_of(value: Column) -> Column:
    fits = [F.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in KINDS.items()]
    return F.coalesce(*fits)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data in any of the known formats; null for anything else."""
    new = {"email": _email, "date": _date, "address": _address, "phone": _phone, "abroad": _phone, "social": _social, "card": _card}
    return _once(kind_of(value), lambda kind: F.coalesce(*(F.when(kind == name, make(value, key)) for name, make in new.items())))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced, and ``n_replaced``, how many pieces there were.

    Keep ``key`` secret and the same for all documents that shall stay linked. A
    null text stays null and an empty one empty, with none replaced. Every row and
    all other columns are returned; a column named ``n_replaced`` is overwritten.
    """
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    new = F.transform(found, lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))

    def rebuilt(values: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, PERSONAL, -1).alias("gap"), values.alias("value"))
        joined = F.transform(pieces, lambda p: F.concat(p["gap"], F.coalesce(p["value"]["new"], p["value"]["old"], F.lit(""))))
        return F.struct(F.array_join(joined, "").alias("text"),
                        F.size(F.filter(values, lambda v: v["new"].isNotNull())).cast("long").alias("n_replaced"))

    replaced = F.when(text.rlike(HINT), _once(new, rebuilt))
    return (docs.withColumn("n_replaced", replaced)
            .withColumns({"text": F.coalesce("n_replaced.text", text),
                          "n_replaced": F.coalesce("n_replaced.n_replaced", F.lit(0).cast("long"))}))

"""Format-preserving pseudonyms for personal data in texts, in Spark expressions only.

Found values are validated, then moved by a keyed permutation (a Feistel network) within
their own format, so equal values stay equal across documents, different ones stay
different, and only the holder of the key can link them back:

- payment cards that pass the Luhn check stay cards that pass it;
- telephone numbers keep their country code and punctuation, social security numbers
  their dashes;
- IPv4 addresses become other IPv4 addresses;
- dates become other real dates of the same century, in the same notation;
- e-mail addresses keep their domain and the shape of the name before it.

Numbers that fail their check (a wrong check digit, a 31st of February) stay as they are,
and so does all other text. Each text is handled within its row: nothing is shuffled.

Odd rows: null and empty texts stay so; repeated rows get equal results; all other
columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.netvigil.pseudonymKey"

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"
_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
_IP = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])"
_CARD = r"(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
_PHONE = (r"(?:(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
          r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{1,4}){3,5})")
_SSN = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
# The look-ahead lets the search pass over letters without trying any alternative.
_NUMBER = rf"(?=[0-9+(])(?:{_IP}|(?<![\w+])(?:{_CARD}|{_DATE}|{_SSN}|{_PHONE})(?!\w))"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then` of a value that is computed once, however often `then` mentions it."""
    return F.transform(F.array(value), then)[0]


def _hash(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_number(value: Column, high: Column, low: Column, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to high * low - 1."""
    def step(s: Column, k: Column) -> Column:
        return _let(F.pmod(s["l"] + _number(_hash(key, k, high, s["r"])), high), lambda left: F.struct(
            left.alias("l"), F.pmod(s["r"] + _number(_hash(key, k, low, left, F.lit("r"))), low).alias("r")))

    start = F.struct(F.floor(value / low).cast("long").alias("l"), F.pmod(value, low).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["l"] * low + s["r"])


def permute_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts of one shape: digits stay digits, letters a-z letters."""
    def shifted(text: Column, digest: Column) -> Column:
        def move(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, F.pmod(i, F.lit(10)) * 6 + 1, F.lit(6)), 16, 10).cast("int")
            return (F.when(c.rlike("^[0-9]$"), F.char(48 + F.pmod(F.ascii(c) - 48 + by, F.lit(10))))
                    .when(c.rlike("^[a-z]$"), F.char(97 + F.pmod(F.ascii(c) - 97 + by, F.lit(26)))).otherwise(c))
        return F.array_join(F.transform(F.split(text, ""), move), "")

    def step(s: Column, k: Column) -> Column:
        return F.struct(s["r"].alias("l"), 
                        _let(_hash(key, k, F.length(value), s["r"]), lambda d: shifted(s["l"], d)).alias("r"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, F.length(value)).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: F.concat(s["l"], s["r"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _into(shape: Column, digits: Column) -> Column:
    """`shape` with its digits replaced, in order, by `digits`."""
    def place(c: Column, i: Column, digits: Column) -> Column:
        nth = F.length(_digits(F.substring(shape, F.lit(1), i + 1)))
        return F.when(c.rlike("^[0-9]$"), F.substring(digits, nth, F.lit(1))).otherwise(c)
    return _let(digits, lambda digits: F.array_join(F.transform(F.split(shape, ""), lambda c, i: place(c, i, digits)), ""))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    whole = _let(permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key), lambda body: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(body, c.cast("string"))),
        lambda d: F.call_function("luhn_check", d))[0])
    return F.when(F.call_function("luhn_check", digits), _into(value, whole)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    code = F.regexp_extract(value, r"^(\+[0-9]{1,3}(?=[ .(-]))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _into(rest, permute_text(_digits(rest), key)))


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p.cast("long"))
    moved = permute_number(number, F.lit(65536), F.lit(65536), key)
    return _let(moved, lambda n: F.concat_ws(".", *[F.pmod(F.shiftright(n, b), F.lit(256)).cast("string") for b in (24, 16, 8, 0)]))


def _date(value: Column, key: str) -> Column:
    """Centuries have 36,524 = 92 * 397 days, or 36,525 = 75 * 487 if they begin with a leap year."""
    out = F.when(F.try_to_timestamp(value, F.lit("MM/dd/yyyy")).isNotNull(), _month_first(value, key)).otherwise(value)
    for notation, pattern in (("dd/MM/yyyy", r"^..\/"), ("dd.MM.yyyy", r"^..\."), ("yyyy-MM-dd", r"^....-")):
        day = F.try_to_timestamp(value, F.lit(notation)).cast("date")
        century = F.floor(F.year(day) / 100).cast("int")
        first = F.make_date(century * 100, F.lit(1), F.lit(1))
        leap = century % 4 == 0
        moved = permute_number(F.datediff(day, first).cast("long"), F.when(leap, 75).otherwise(92),
                               F.when(leap, 487).otherwise(397), key)
        out = F.when(value.rlike(pattern) & day.isNotNull(), F.date_format(F.date_add(first, moved.cast("int")), notation)).otherwise(out)
    return out


def _month_first(value: Column, key: str) -> Column:
    """A date that can only be read with the month first, to another such date of its century.

    Days 13 to 28, which every month has, move among themselves, and so do days 29 and 30, days 31
    and the 29ths of February. So no two dates get one pseudonym, in either way of writing.
    """
    month, day, year = (F.split(value, "/")[i].cast("int") for i in range(3))
    in_century, leap = year % 100, (year % 400) < 100
    long_months = F.array(*[F.lit(m) for m in (1, 3, 5, 7, 8, 10, 12)])

    def written(m: Column, d: Column, y: Column) -> Column:
        return F.format_string("%02d/%02d/%04d", m.cast("int"), d.cast("int"), (year - in_century + y).cast("int"))

    def moved(place: Column, rows: Column | int, columns: Column | int, back: Callable[[Column], Column]) -> Column:
        rows, columns = (F.lit(x) if isinstance(x, int) else x for x in (rows, columns))
        return _let(permute_number(place.cast("long"), rows, columns, key), back)

    first_leap = F.when(leap, 0).otherwise(1)  # 1900 had no 29th of February
    return (F.when(day <= 28, moved((in_century * 12 + month - 1) * 16 + day - 13, 150, 128, lambda n: written(
                F.floor(n / 16) % 12 + 1, n % 16 + 13, F.floor(n / 192))))
            .when(month == 2, moved(F.floor(in_century / 4) - first_leap, F.when(leap, 5).otherwise(4), F.when(leap, 5).otherwise(6),
                                    lambda n: written(F.lit(2), F.lit(29), (n + first_leap) * 4)))
            .when(day == 31, moved(in_century * 7 + F.array_position(long_months, month) - 1, 28, 25, lambda n: written(
                F.get(long_months, (n % 7).cast("int")), F.lit(31), F.floor(n / 7))))
            .otherwise(moved((in_century * 11 + month - 1 - F.when(month > 2, 1).otherwise(0)) * 2 + day - 29, 44, 50, lambda n: written(
                F.floor(n / 2) % 11 + F.when(F.floor(n / 2) % 11 == 0, 1).otherwise(2), n % 2 + 29, F.floor(n / 22)))))


def _email(value: Column, key: str) -> Column:
    return F.concat(permute_text(F.lower(F.substring_index(value, "@", 1)), key), F.lit("@"), F.substring_index(value, "@", -1))


def _pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found number; the number itself if it fails its check."""
    return (F.when(value.rlike(f"^{_IP}$"), _ip(value, key))
            .when(value.rlike(f"^{_DATE}$"), _date(value, key))
            .when(value.rlike(f"^{_CARD}$"), _card(value, key))
            .otherwise(_phone(value, key)))


def _replace(text: Column, pattern: str, by: Callable[[Column], Column]) -> Column:
    """`text` with every match of `pattern` replaced by a function of the match."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), by)
    return F.array_join(F.flatten(F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("new")),
        lambda x: F.array(x["before"], F.coalesce(x["new"], F.lit(""))))), "")


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """`docs` with the personal data in `column` replaced by pseudonyms under `key`."""
    text = F.col(column)
    docs = docs.withColumn(column, F.when(text.contains("@"), _replace(text, _EMAIL, lambda v: _email(v, key))).otherwise(text))
    return docs.withColumn(column, F.when(text.rlike(_NUMBER), _replace(text, _NUMBER, lambda v: _pseudonym(v, key))).otherwise(text))


def stored_key(spark: SparkSession) -> str:
    """The key in the session's settings; without one, a fixed key that hides nothing from a reader of this code."""
    return spark.conf.get(KEY_SETTING, "netvigil")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for the personal data in their texts."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), stored_key(spark))

"""Pseudonyms for personal data, by keyed permutations that keep the format.

Private values are found by pattern and checked: card numbers by their check digit, dates
against the calendar, addresses and social security numbers by their ranges. Each valid value
is then permuted among the values of its own format by a Feistel network with a secret key.
So the same value gets the same pseudonym in every document, two values never share one, and
a pseudonym is again a valid value: a card number passes its check, a date exists.

Everything is SQL functions. Texts without a digit or an @ are not searched at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.frames import packed, unpacked

KEY_SETTING = "spark.contrail.pseudonymKey"

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
CLOUD_KEY = r"\bAKIA[0-9A-Z]{16}\b"
PASSWORD = r"\bpassword=[^\s&;,\"']+"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
#: North American numbers without a country code: area code and exchange begin with 2 to 9. With spaces alone, no other number may stand beside them.
NATIONAL_PHONE = (
    r"(?:(?<!\d)(?<!\d[.-])|(?<=(?<!\d)1[.-]))(?:\([2-9]\d{2}\)[ .-]?[2-9]\d{2}[ .-]|[2-9]\d{2}-[2-9]\d{2}-|[2-9]\d{2}\.[2-9]\d{2}\.)\d{4}(?![.-]?\d)"
    r"|(?:(?<!\d)(?<!\d[ .,-])|(?<=(?<![\d.,-])1 ))[2-9]\d{2} [2-9]\d{2} \d{4}(?![ .,-]?\d)"
)
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d)"
DAY = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![/-]?\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
CARD_LENGTHS = range(19, 12, -1)
PRIVATE = "|".join((EMAIL, CLOUD_KEY, PASSWORD, PHONE, NATIONAL_PHONE, ADDRESS, DAY, SOCIAL_SECURITY))

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31, and the root of the smallest square that holds them.
FIRST_DAY, DAYS, DAYS_ROOT = "1900-01-01", 73_049, 271
#: A permutation of a larger set is repeated until it lands in the wanted one. A step misses in
#: less than half of all cases, so that so many in a row don't happen.
STEPS = 100


def _number(digest: Column, at: Column | int) -> Column:
    """Eight hex digits of a digest as a number."""
    return F.conv(F.substring(digest, F.lit(at) if isinstance(at, int) else at, F.lit(8)), 16, 10).cast("long")


def permuted_text(value: Column, key: Column) -> Column:
    """Permute digits among digits and letters among letters of the same case; the rest stays in place."""

    def shifted(half: Column, digest: Column) -> Column:
        def one(i: Column) -> Column:
            char = F.substring(half, i, F.lit(1))
            by = _number(digest, (i * 3) % 120 + 1)
            code = F.ascii(char)
            ranges = ((48, 57), (65, 90), (97, 122))
            out = F.when(F.lit(False), char)
            for low, high in ranges:
                out = out.when(code.between(low, high), F.char((code - low + by) % (high - low + 1) + low))
            return out.otherwise(char)

        return F.when(half == "", half).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(half), F.lit(1))), one), ""))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    done = lambda s: F.concat(s["a"], s["b"])
    step = lambda s, i: F.struct(s["b"].alias("a"), shifted(s["a"], F.sha2(F.concat_ws("|", key, i, F.length(value), s["b"]), 512)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, done)


def permuted_number(value: Column, root: int, key: Column) -> Column:
    """Permute the whole numbers from 0 to root * root - 1."""
    start = F.struct(F.floor(value / root).cast("long").alias("a"), (value % root).cast("long").alias("b"))
    step = lambda s, i: F.struct(s["b"].alias("a"), ((s["a"] + _number(F.sha2(F.concat_ws("|", key, i, F.lit(root), s["b"]), 256), 1)) % root).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * root + s["b"])


def _until(value: Column, permute: Callable[[Column], Column], valid: Callable[[Column], Column]) -> Column:
    """Permute a valid value until the result is valid too: a permutation of the valid values."""
    start = F.struct(permute(value).alias("value"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, lambda s, _: F.when(valid(s["value"]), s).otherwise(F.struct(permute(s["value"]).alias("value"))), lambda s: s["value"])


def _is_card(value: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))


def _cards(text: Column) -> Column:
    """All card numbers in a text, as a pattern: runs of whole digit groups that pass the check, whatever digits stand beside them.

    Runs may overlap, so they are looked for at every group and in every length. Where several
    begin at one place, 16 digits go first, then the longest.
    """
    lengths = sorted(CARD_LENGTHS, key=lambda n: n != 16)
    runs = [F.regexp_extract_all(text, F.lit(rf"(?<!\d)(?=(\d(?:[ -]?\d){{{n - 1}}})(?!\d))"), F.lit(1)) for n in lengths]
    return F.array_join(F.array_distinct(F.filter(F.concat(*runs), _is_card)), "|")


def _card(value: Column, key: Column) -> Column:
    body = permuted_text(F.substring(value, F.lit(1), F.length(value) - 1), key)
    whole = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string"))), _is_card)
    return F.when(_is_card(value), F.element_at(whole, 1)).otherwise(value)


def _day(value: Column, key: Column) -> Column:
    """A date of 1900 to 2099 becomes another one in the same notation."""
    out = F.when(F.lit(False), value)
    for notation in ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy"):
        n = F.datediff(F.try_to_timestamp(value, F.lit(notation)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        other = _until(n.cast("long"), lambda x: permuted_number(x, DAYS_ROOT, key), lambda x: x < DAYS)
        out = out.when(n.between(0, DAYS - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), other.cast("int")), notation))
    return out.otherwise(value)


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, x: n * 256 + x)
    other = permuted_number(number, 65_536, key)
    octets = [F.shiftright(other, by).bitwiseAND(F.lit(255)).cast("string") for by in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda x: x < 256), F.concat_ws(".", *octets)).otherwise(value)


def _social_security(value: Column, key: Column) -> Column:
    valid = lambda x: x.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$")
    return F.when(valid(value), _until(value, lambda x: permuted_text(x, key), valid)).otherwise(value)


def _national_phone(value: Column, key: Column) -> Column:
    return _until(value, lambda x: permuted_text(x, key), lambda x: x.rlike(r"^\(?[2-9]\d{2}\D+[2-9]"))


def _after(prefix: str, value: Column, key: Column) -> Column:
    """Permute what follows a prefix that the format needs."""
    kept = F.regexp_extract(value, prefix, 0)
    return F.concat(kept, permuted_text(F.substring(value, F.length(kept) + 1, F.length(value)), key))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a value that its format's check rejects stays as it is."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(permuted_text(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value))))
        .when(value.startswith("AKIA"), _after("^AKIA", value, key))
        .when(value.startswith("password="), _after("^password=", value, key))
        .when(value.startswith("+"), _after(r"^\+\d{1,3}[ .-]?\(?", value, key))
        .when(whole(NATIONAL_PHONE), _national_phone(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DAY), _day(value, key))
        .when(whole(SOCIAL_SECURITY), _social_security(value, key))
        .otherwise(_card(value, key))
    )


def without_personal_data(text: Column, key: Column) -> Column:
    """A text with pseudonyms in place of all private values; null stays null."""

    def replaced(pattern: Column) -> Column:
        found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda value: pseudonym(value, key))
        return F.array_join(F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")

    cards = F.when(text.rlike(CARD), _cards(text)).otherwise("")
    pattern = F.when(cards == "", F.lit(PRIVATE)).otherwise(F.concat(F.lit(PRIVATE + r"|(?<!\d)(?:"), cards, F.lit(r")(?!\d)")))
    return F.when(text.rlike("[0-9@]") & (text.rlike(PRIVATE) | text.rlike(CARD)), replaced(pattern)).otherwise(text)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with pseudonyms for personal data in `text`; all rows, and all other columns, stay as they are.

    Null and empty texts stay. `key` is the secret: with it pseudonyms agree between
    tables and runs, without it they can't be traced back.
    """
    rows = packed(docs, text="text")
    return unpacked(rows, docs, text=without_personal_data(F.col("text"), F.lit(key)))


def pseudonym_key(spark: SparkSession) -> str:
    """The key that the session names in `spark.contrail.pseudonymKey`, or one for trying out."""
    return spark.conf.get(KEY_SETTING, "no secret")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of e-mail, phone, card, network and other private values and dates."""
    return pseudonymised(spark.read.parquet(f"{data_dir}/documents.parquet"), pseudonym_key(spark))

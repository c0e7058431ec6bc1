"""Find and mask personal data in texts, with Spark expressions only.

Patterns propose spans. Validators confirm or reject them: the range of address
parts, the number of digits, the Luhn sum of card numbers, the remainder by 97 of bank
account numbers. Each kind starts with a score of its own, and words before a
span raise it; spans below ``LEAST_SCORE`` are dropped. E-mail and network addresses, card
and phone numbers that pass their validator always reach it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.llm.arrays import bind, cut, pieces, running_totals
from conform.sources.tables import read_table

LEAST_SCORE = 0.5

# Context words count within so many characters before a span, and add so much to its score.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4

DIGITS_AND_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

SPAN = "struct<kind: string, start: bigint, end: bigint, score: double>"


def _digits(match: Column) -> Column:
    return F.length(F.regexp_replace(match, "[^0-9]", ""))


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""

    def add(acc: Column, i: Column, digits: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return acc + F.when(i % 2 == 1, doubled).otherwise(digit)

    def sums(digits: Column) -> Column:
        places = F.sequence(F.lit(0), F.length(digits) - 1)
        return F.aggregate(places, F.lit(0), lambda acc, i: add(acc, i, digits)) % 10 == 0

    return bind(F.translate(match, " -", ""), lambda d: F.when(F.length(d).between(16, 19), sums(d)).otherwise(False))


def _mod_97(match: Column) -> Column:
    """With the first four characters moved to the end and letters read as 10 to 35, the number leaves 1 by 97."""

    def remainder(text: Column) -> Column:
        def add(acc: Column, i: Column) -> Column:
            value = F.position(F.substring(text, i, F.lit(1)), F.lit(DIGITS_AND_LETTERS)) - 1
            return (acc * F.when(value > 9, 100).otherwise(10) + value) % 97

        return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0), add) == 1

    plain = F.translate(match, " ", "")
    return bind(F.concat(F.substring(plain, 5, 30), F.substring(plain, 1, 4)), remainder)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``hint`` is a text that every match contains."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    hint: str = ""
    context: str = ""


# Possessive quantifiers and the test for a started run keep matching linear on long runs;
# \G lets a match begin right behind the one before it.
BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, hint="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         lambda m: F.forall(F.split(m, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
             r"\A(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z")), 0.6, hint="."),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _luhn, 0.9),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: _digits(m).between(8, 15), 0.6, hint="+"),
]
MORE_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _mod_97, 0.9),
    Kind("secret", r"(?<![A-Za-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{32,}+(?![A-Za-z0-9])",
         lambda m: F.lit(True), 0.3, context=r"\b(?:token|secret|password|api.?key)\b"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, hint="-", context=r"\b(?:ssn|social security)\b"),
]


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed matches of one kind, in the order of the text."""
    pattern = F.lit(kind.pattern)

    def scored(start: Column, match: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            before = F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)).cast("int") + 1,
                                 F.least(start, F.lit(CONTEXT_CHARS)).cast("int"))
            score += F.when(F.lower(before).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.when(kind.valid(match), score).otherwise(0.0)

    def located(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        sized = F.zip_with(gaps, matches, lambda gap, match: F.struct(
            F.length(gap).cast("bigint").alias("gap"), match.alias("match"), F.length(match).cast("bigint").alias("size")))
        return bind(sized, lambda parts: F.zip_with(
            parts, running_totals(F.transform(parts, lambda x: x["gap"] + x["size"])), lambda x, before: F.struct(
                F.lit(kind.name).alias("kind"), (before + x["gap"]).alias("start"),
                (before + x["gap"] + x["size"]).alias("end"), scored(before + x["gap"], x["match"]).alias("score"))))

    none = F.array().cast(f"array<{SPAN}>")
    found = bind(F.regexp_extract_all(text, pattern, 0), lambda m: F.when(F.size(m) > 0, located(m)).otherwise(none))
    found = F.filter(found, lambda s: s["score"] >= LEAST_SCORE)
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none) if kind.hint else found


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: the personal data of each whole text, by kind and then by place.

    Places are counted in code points, ends are exclusive. Spans of one kind never
    overlap; those of different kinds may. A null or empty text has none, repeated
    rows all stay, and a column named ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("spans", F.concat(*[_spans(whole, kind) for kind in [*BASE_KINDS, *MORE_KINDS]]))


def mask_personal_data(found: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``find_personal_data`` with each span replaced by its kind, as in ``[EMAIL]``.

    Of spans that overlap, the first names the whole stretch. A null text stays null.
    """
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    none = F.array().cast("array<string>")

    def masked(known: Column) -> Column:
        def replace(acc: Column, span: Column) -> Column:
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            parts = F.concat(acc["parts"], F.array(cut(known["pieces"], acc["at"], span["start"]), label))
            return F.struct(F.greatest(acc["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= acc["at"], parts).otherwise(acc["parts"]).alias("parts"))

        def replace_all(acc: Column, group: Column) -> Column:
            spans = F.slice(known["spans"], group * known["width"] + 1, known["width"])
            return bind(F.aggregate(spans, F.struct(acc["at"].alias("at"), none.alias("parts")), replace), lambda new: F.struct(
                new["at"].alias("at"), F.concat(acc["parts"], F.array(F.array_join(new["parts"], ""))).alias("parts")))

        # Appending copies an array, so spans are taken in groups of about the square root of their number.
        start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("parts"))
        return F.aggregate(F.sequence(F.lit(0), known["width"]), start, replace_all, lambda acc: F.concat(
            F.array_join(acc["parts"], ""), cut(known["pieces"], acc["at"], known["length"])))

    known = F.struct(pieces(F.col(text)).alias("pieces"), in_order.alias("spans"), F.length(text).cast("bigint").alias("length"),
                     F.ceil(F.sqrt(F.size("spans"))).cast("int").alias("width"))
    return found.withColumn(text, F.when(F.size("spans") > 0, bind(known, masked)).otherwise(F.col(text)))


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by base kind and all spans as ``kind:start:end``.

    ``base_sha256`` digests the joined spans of the base kinds.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", "spans")
    base = [kind.name for kind in BASE_KINDS]
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_joined(_of_kinds(base)), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))

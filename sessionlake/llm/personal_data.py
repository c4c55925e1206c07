"""Find personal data in texts with DataFrame expressions only.

Regular expressions propose spans, checksums confirm them, and words just
before a span raise or lower its score.  Everything happens in one pass over
the rows, without a shuffle.

The patterns start only where a run of their characters starts and never step
back inside one, so a text of one endless run takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.sources.tables import read_table

#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
_BLOCK = 64


#: Characters of an account number (IBAN) by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Account numbers as long as their country's are, so that words after them stay out; other countries' may vary."""
    known = {n: names.replace(" ", "|") for n, names in _IBAN_LENGTHS.items()}
    exact = "|".join(rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, names in known.items())
    other = rf"(?!{'|'.join(known.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
    return f"(?<![A-Za-z0-9])(?:{exact}|{other})(?![A-Za-z0-9])"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), F.lit(0))


def luhn(span: Column) -> Column:
    """Whether the digits of a span pass the Luhn check."""
    places = F.transform(_chars(F.reverse(_digits(span))), lambda c, i: F.when(i % 2 == 0, F.ascii(c) - 48).otherwise(
        F.when(c > "4", (F.ascii(c) - 48) * 2 - 9).otherwise((F.ascii(c) - 48) * 2)))
    return F.aggregate(places, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(span: Column) -> Column:
    """Whether an account number leaves 1 modulo 97: first four characters moved to the end, letters as 10 to 35."""
    plain = F.regexp_replace(span, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    return F.aggregate(_chars(turned), F.lit(0), lambda a, c: F.when(
        c.between("0", "9"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97) == 1


def _octets(span: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return span.rlike(rf"^{part}(?:\.{part}){{3}}$")


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a character without which a text can't hold it.  A span that
    passes ``check`` scores ``score``, plus 0.3 if a word of ``context`` comes
    shortly before it, less 0.2 if a word of ``against`` does.
    """

    name: str
    pattern: str
    check: object
    score: float
    context: str
    needs: str = ""
    against: str = "order|version|serial|article"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda s: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda s: F.length(_digits(s)).between(13, 19) & luhn(s), 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda s: F.length(_digits(s)).between(9, 15), 0.6, "phone|call|mobile|fax|tel", "+"),
)
#: Kinds beside the plain ones.  Spans of these count only from a score of 0.6.
MORE_KINDS = (
    Kind("iban", _iban_pattern(), mod97, 0.8, "iban|account|bank"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda s: ~s.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"social security|\bssn\b", "-"),
)


def _step(gaps: str):
    """Length of a match and of the text between it and the match before it."""
    return lambda match, i: F.length(match) + F.length(F.get(gaps, i))


def _total(part: Column) -> Column:
    return F.aggregate(part, F.lit(0), lambda a, x: a + x)


def _blocks(steps: Column) -> Column:
    """Sums of each 64 elements, so that running sums of long arrays stay cheap."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")),
                       lambda b: _total(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))


def _sum_to(steps: Column, blocks: Column, i: Column) -> Column:
    """Sum of the elements up to and with number ``i``, from 0."""
    block = F.floor(i / _BLOCK).cast("int")
    return _total(F.slice(blocks, F.lit(1), block)) + _total(F.slice(steps, block * _BLOCK + 1, i % _BLOCK + 1))


def _spans(kind: Kind, least_score: float) -> Column:
    """Confirmed spans of one kind, from its matches and the texts between them."""
    def span(match: Column, i: Column) -> Column:
        before = F.lower(F.right(F.get(f"{kind.name}_gaps", i), F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), 0.3).otherwise(0.0) \
            - F.when(before.rlike(kind.against), 0.2).otherwise(0.0)
        end = _sum_to(F.col(f"{kind.name}_steps"), F.col(f"{kind.name}_blocks"), i)
        return F.struct(F.lit(kind.name).alias("kind"), (end - F.length(match)).alias("start"), end.alias("end"),
                        F.when(kind.check(match), F.least(score, F.lit(1.0))).alias("score"))

    least = 0.0 if kind in KINDS else least_score
    return F.filter(F.transform(kind.name, span), lambda s: s["score"] >= least)


def find_personal_data(docs: DataFrame, text_column: str = "text", kinds=KINDS + MORE_KINDS,
                       least_score: float = 0.6) -> DataFrame:
    """Add ``spans`` to every row: its personal data in the order of ``kinds``, then of place.

    A span has ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``score``.  Spans of one kind don't overlap; those of two kinds may.  Those
    of the plain kinds stay whatever their score.  A null or empty text has an
    empty list.  An existing column ``spans`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "spans"]) if docs.columns else F.struct()
    work = docs.select(row.alias("row"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    work = work.select("row", "text", *[
        F.when(F.contains("text", F.lit(k.needs)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
        .otherwise(none).alias(k.name) for k in kinds])
    work = work.select("row", *[k.name for k in kinds], *[
        F.when(F.size(k.name) > 0, F.split("text", k.pattern, -1)).otherwise(none).alias(f"{k.name}_gaps") for k in kinds])
    work = work.withColumns({f"{k.name}_steps": F.transform(
        k.name, _step(f"{k.name}_gaps")) for k in kinds})
    work = work.withColumns({f"{k.name}_blocks": _blocks(F.col(f"{k.name}_steps")) for k in kinds})
    found = [_spans(k, least_score) for k in kinds]
    return work.select("row", F.concat(*found).alias("spans")).select("row.*", "spans")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of(kind: Kind):
    return lambda span: span["kind"] == kind.name


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts of the plain kinds, a digest of their places, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", "spans")
    plain = F.filter("spans", lambda s: reduce(Column.__or__, [s["kind"] == k.name for k in KINDS]))
    return found.select(
        "doc_id", *[F.size(F.filter("spans", _of(k))).cast("long").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(span_list(plain), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))

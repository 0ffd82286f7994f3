"""Secrets in texts, found with Spark's own functions only.

Three kinds have a form of their own: assignments to a telling name, access
keys and long hexadecimal strings.  Any other long string of encoding
characters is put to a battery of randomness tests for the encoding it seems to
have: chi-squared evenness of its symbols, runs of character classes and serial
correlation.  It must pass as random, and written words of its length must
hardly ever look so: that second p-value is held to a false discovery rate
within the document, with longer strings weighing more.
Positions are counted in code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import unused_name

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED = 6
# A run that is long enough is found whole, since shorter ones cannot hold it.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# A whole run of encoding characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

# Encodings by the first pattern that holds: number of symbols, and the chance that
# the class of a random symbol differs from the one before.  Classes are digits,
# small and capital letters, or vowels and consonants where all are of one case.
ENCODINGS = [
    ("^[0-9]+$", 10, 0.0),
    ("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.47),
    ("^([a-z]+|[A-Z]+)$", 26, 0.31),
    ("^([0-9a-z]+|[0-9A-Z]+)$", 36, 0.40),
    ("^[A-Za-z]+$", 52, 0.50),
    ("", 64, 0.62),
]
DIGITS, ONE_CASE = ENCODINGS[0][1], ENCODINGS[2][0]
# How words and identifiers behave: chance that two symbols agree (of all letters, and
# as a multiple of even use in smaller alphabets), that the character class changes from
# one symbol to the next, and that a vowel and a consonant follow each other.
WORD_AGREEMENT, WORD_REPETITION, WORD_CHANGES, WORD_ALTERNATION = 0.066, 1.7, 0.15, 0.55
# Strings that fewer random ones than this resemble are not random.
LEAST_RANDOM = 1e-3


def running(values: Column, combine: Callable[[Column, Column], Column], zero: Column) -> Column:
    """Running totals of an array, each including its own element.

    Worked in blocks of about the square root of its length, so that long
    arrays are not copied once per element.
    """
    def totals(block: Column, first: Column) -> Column:
        return F.slice(F.aggregate(block, F.array(first), lambda got, x: F.concat(got, F.array(combine(F.element_at(got, -1), x)))),
                       2, F.greatest(F.size(block), F.lit(1)))

    width = F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1))
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), width), lambda at: F.slice(values, at, width))
    before = F.aggregate(blocks, F.array(zero), lambda got, b: F.concat(got, F.array(F.aggregate(b, F.element_at(got, -1), combine))))
    return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), totals))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value)."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    ends = running(F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.length(a) + F.length(b)),
                   lambda a, b: a + b, F.lit(0))
    return F.zip_with(ends, found, lambda end, value: F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))


def normal_below(z: Column) -> Column:
    """Share of a normal distribution below ``z``, by a logistic approximation."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1.0 / (1.0 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def combined(*chances: Column) -> Column:
    """Fisher's combination of two or three independent p-values."""
    joint = -sum(F.log(F.greatest(p, F.lit(1e-12))) for p in chances)
    return F.exp(-joint) * (1 + joint + (joint * joint / 2 if len(chances) == 3 else 0))


def encoding(value: Column, column: int) -> Column:
    """What ``ENCODINGS`` says of the value's encoding."""
    found = F.lit(float(ENCODINGS[-1][column]))
    for row in reversed(ENCODINGS[:-1]):
        found = F.when(value.rlike(row[0]), F.lit(float(row[column]))).otherwise(found)
    return found


def class_changes(value: Column) -> Column:
    """How often the character class changes; separators join words and change nothing."""
    one_case = value.rlike(ONE_CASE)
    classes = F.when(one_case, F.translate(F.lower(value), "aeiouybcdfghjklmnpqrstvwxz", "0" * 6 + "a" * 20)).otherwise(
        F.regexp_replace(value, "[^0-9A-Za-z]+", ""))
    for kind in ("[0-9]+", "[a-z]+", "[A-Z]+"):
        classes = F.regexp_replace(classes, kind, kind[1])
    return F.greatest(F.length(classes).cast("double") - 1, F.lit(0.0))


def measured(values: Column) -> Column:
    """``values`` (start, end, value) with the figures that the tests need.

    Serial correlation is that of each symbol's code with the next one's, 1 if
    all are equal.  Every step names its results, so none is worked out twice.
    """
    total = lambda numbers: F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)
    coded = F.transform(values, lambda m: F.struct(m["start"], m["end"], m["value"], F.transform(
        F.filter(F.split(m["value"], ""), lambda c: c != ""), lambda c: F.ascii(c).cast("double")).alias("codes")))
    summed = F.transform(coded, lambda m: F.struct(
        m["start"], m["end"], m["value"], F.size(m["codes"]).cast("double").alias("n"),
        total(m["codes"]).alias("sum"), total(F.transform(m["codes"], lambda c: c * c)).alias("squares"),
        total(F.zip_with(F.slice(m["codes"], 1, F.size(m["codes"]) - 1), F.slice(m["codes"], 2, F.size(m["codes"]) - 1),
                         lambda a, b: a * b)).alias("products"),
        (F.element_at(m["codes"], 1) + F.element_at(m["codes"], -1)).alias("ends"),
        total(F.transform(F.array_distinct(m["codes"]), lambda c: F.pow(
            F.size(F.filter(m["codes"], lambda other: other == c)).cast("double"), F.lit(2.0)))).alias("alike")))
    spread = lambda m: m["squares"] - m["sum"] * m["sum"] / m["n"]
    return F.transform(summed, lambda m: F.struct(
        m["start"], m["end"], m["value"], m["n"], (m["alike"] - m["n"]).alias("agreeing"), class_changes(m["value"]).alias("changes"),
        encoding(m["value"], 1).alias("symbols"), encoding(m["value"], 2).alias("change_rate"), m["value"].rlike(ONE_CASE).alias("one_case"),
        F.when(spread(m) > 1e-6, (m["products"] - m["sum"] / m["n"] * (2 * m["sum"] - m["ends"])
                                  + (m["n"] - 1) * F.pow(m["sum"] / m["n"], F.lit(2.0))) / spread(m)).otherwise(1.0).alias("serial")))


def chance_of_words(m: Column) -> Column:
    """How likely a written name of the same length looks as random as the
    ``measured`` string (0 to 1); 1 if the string fails the tests of randomness
    or is a mere number, which keys are not."""
    n, size, steps = m["n"], m["symbols"], m["n"] - 1
    above = lambda count, rate: (count - steps * rate) / F.sqrt(F.greatest(steps * rate * (1 - rate), F.lit(1.0)))

    chi_squared = size * m["agreeing"] / n + size - n
    uneven = 1 - normal_below((chi_squared - (size - 1)) / F.sqrt(2 * (size - 1) * steps / n))
    # Words keep to one class of characters, but alternate vowels and consonants.
    ordered = F.when(m["one_case"], 1 - normal_below(above(m["changes"] - 0.5, m["change_rate"]))).otherwise(
        normal_below(above(m["changes"] + 0.5, m["change_rate"])))
    followed = 2 * (1 - normal_below(F.abs(m["serial"] + 1 / n) * F.sqrt(n)))
    random = combined(uneven, ordered, followed)

    expected = n * steps / 2 * F.greatest(F.lit(WORD_AGREEMENT), WORD_REPETITION / size)
    even = normal_below((m["agreeing"] / 2 + 0.5 - expected) / F.sqrt(expected))
    mixed = F.when(m["one_case"], normal_below(above(m["changes"] + 0.5, F.lit(WORD_ALTERNATION)))).otherwise(
        1 - normal_below(above(m["changes"] - 0.5, F.lit(WORD_CHANGES))))
    return F.when((random < LEAST_RANDOM) | (size == DIGITS), F.lit(1.0)).otherwise(combined(even, mixed))


def discoveries(candidates: Column, rate: float) -> Column:
    """Candidates (with ``chance``) kept at a false discovery rate.

    Benjamini-Hochberg over one document, each p-value divided by the string's
    share of the mean length.
    """
    mean = F.aggregate(candidates, F.lit(0.0), lambda got, c: got + F.length(c["value"])) / F.size(candidates)
    weighed = F.array_sort(F.transform(candidates, lambda c: F.struct(
        (c["chance"] * mean / F.length(c["value"])).alias("p"), c["start"], c["end"], c["value"])))
    last = F.aggregate(F.transform(weighed, lambda c, i: F.when(c["p"] <= (i + 1) * rate / F.size(candidates), i + 1).otherwise(0)),
                       F.lit(0), lambda a, b: F.greatest(a, b))
    return F.transform(F.slice(weighed, 1, last), lambda c: F.struct(c["start"], c["end"], c["value"]))


def labelled(found: str, order: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind_order"), m["end"].alias("end"), F.lit(KINDS[order]).alias("kind")))


def find_secrets(docs: DataFrame, text: str = "text", output: str = "secrets", rate: float = 1e-3) -> DataFrame:
    """``docs`` with the array ``output`` of (start, kind_order, end, kind), sorted.

    A null or empty text has none.  Random strings that overlap a span of the
    three fixed kinds are not listed again.  A column named ``output`` is
    replaced; no row is moved or dropped.
    """
    docs = docs.drop(output)
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)")
    lower = F.lower(body)
    named = lower.contains(ASSIGN_NAMES[0])
    for name in ASSIGN_NAMES[1:]:
        named = named | lower.contains(name)

    assign, access, hexes, other = (f"{output}_{k}_" for k in KINDS)
    found = docs.withColumns({
        assign: F.when(named, F.filter(matches(body, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= LEAST_ASSIGNED)).otherwise(none),
        access: F.when(body.contains("AKIA"), matches(body, ACCESS)).otherwise(none),
        hexes: F.when(body.rlike(HEX), matches(body, HEX)).otherwise(none),
        other: F.when(body.rlike(CANDIDATE), matches(body, CANDIDATE)).otherwise(none),
    })
    fixed = F.concat(assign, access, hexes)
    fresh = F.filter(other, lambda m: ~F.exists(fixed, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    found = found.withColumn(other, F.when(F.size(other) > 0, F.transform(measured(fresh), lambda m: F.struct(
        m["start"], m["end"], m["value"], chance_of_words(m).alias("chance")))))
    found = found.withColumn(other, F.when(F.size(other) > 0, discoveries(F.col(other), rate)).otherwise(none))
    spans = F.array_sort(F.concat(*[labelled(c, i) for i, c in enumerate((assign, access, hexes, other))]))
    return found.withColumn(output, spans).drop(assign, access, hexes, other)


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: counts by fixed kind, a digest of the fixed spans and all spans."""
    found = find_secrets(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, text: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping
    secrets share one.  Texts without secrets stay as they are, null included.

    Write the result before filtering on its text: Spark would move such a filter
    below the redaction and repeat all of its expressions there.
    """
    name = unused_name(docs, "secrets")
    found = find_secrets(docs, text, name)
    spans = F.col(name)
    reached = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), F.lit(0))
    before = F.concat(F.array(F.lit(0)), F.slice(reached, 1, F.greatest(F.size(reached) - 1, F.lit(0))))
    kept = F.zip_with(spans, before, lambda s, end: F.when(
        (s["start"] >= end), F.concat(F.substring(F.col(text), end + 1, s["start"] - end), F.lit(mark))).otherwise(""))
    rest = F.substring(F.col(text), F.element_at(reached, -1) + 1, F.length(text))
    return found.withColumn(text, F.when(F.size(spans) > 0, F.concat(F.array_join(kept, ""), rest)).otherwise(F.col(text))).drop(name)

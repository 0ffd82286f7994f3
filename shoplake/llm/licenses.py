"""Licence notices, headers and texts, found with Spark's own functions only.

Every licence has several wordings.  Texts are read through overlapping windows
as long as the wording sought.  MinHash bands retrieve the wordings that a
window may hold; the share of the wording's word shingles in the window
decides.  Where wordings of several licences or versions fit the same place,
the one with the most shingles there is reported.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.license_texts import WORDINGS

WORD = r"[\p{L}\p{N}]+"
BANDS, BAND_HASHES = 16, 2
# Words that many other texts hold too, sought last.
EVERYDAY = {"under", "the", "terms", "version", "style", "this", "software", "name", "other", "provided", "following", "without", "either"}


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def needed_words(words: list[str], shingle_words: int, containment: float) -> list[str]:
    """Words without which a text cannot hold enough of the wording, as they
    stand in more shingles than may be missing; the most telling first."""
    shingles = {tuple(words[i:i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))}
    held = Counter(w for s in shingles for w in set(s))
    needed = [w for w, n in held.items() if n > (1 - containment) * len(shingles) + 1e-9]
    return sorted(needed, key=lambda w: (w in EVERYDAY, -len(w), w))


def common_parts(needed: list[list[str]]) -> list[str]:
    """A few words such that each list has a word that contains one of them."""
    parts = []
    while needed:
        reached = Counter(w for w in {ws[0] for ws in needed} for ws in needed if any(w in v for v in ws))
        parts.append(max(reached, key=lambda w: (reached[w], len(w), w)))
        needed = [ws for ws in needed if not any(parts[-1] in v for v in ws)]
    return parts


def shingles(words: Column, size: int) -> Column:
    n = F.greatest(F.size(words) - size + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(words, i, size), " ")))


def bands(found: Column) -> Column:
    """Band hashes of a shingle set, each of a few least hashes."""
    least = [F.array_min(F.transform(found, hashed(i))) for i in range(BANDS * BAND_HASHES)]
    return F.array(*[F.xxhash64(F.lit(b), *least[b * BAND_HASHES:(b + 1) * BAND_HASHES]) for b in range(BANDS)])


def hashed(seed: int):
    return lambda s: F.xxhash64(F.lit(seed), s)


def find_licenses(docs: DataFrame, wordings: dict[str, list[str]] = WORDINGS, containment: float = 0.8,
                  shingle_words: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and licence that it shows: doc_id, license,
    first_word of the best window (the first one on ties) and containment.

    Null and empty texts show none.  A wording with a number, such as a
    version, is only found with that number.  A licence without a version (GPL,
    BSD) is reported if no version of it is found in the document.  Wordings are
    an argument, not a table that grows, and so reach every task.  Texts without
    the words that a wording cannot do without are passed over.
    """
    known = sorted({(license, " ".join(words_of(t))) for license, texts in wordings.items() for t in texts if words_of(t)})
    needed = [needed_words(t.split(), shingle_words, containment) for _, t in known]
    if not all(needed):
        raise ValueError(f"wording too long: {known[needed.index([])][1]}")
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    named = F.lit(False)
    for part in common_parts(needed):
        named = named | lower.contains(part)
    # Which windows are worth a look: their length, a word they hold and all words the text must have.
    looks = sorted({(len(t.split()), ws[0], tuple(sorted(ws))) for (_, t), ws in zip(known, needed)})
    look = F.from_json(F.lit(json.dumps([{"length": n, "anchor": w, "needed": ws} for n, w, ws in looks])),
                       "array<struct<length:int,anchor:string,needed:array<string>>>")
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for ws in needed for w in ws})])
    words = (docs.select(F.col(doc_id).alias("doc_id"), lower.alias("text")).where(named)
             .select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
             .withColumn("held", F.array_intersect(vocabulary, "words")))
    live = F.filter(look, lambda k: F.size(F.array_except(k["needed"], F.col("held"))) == 0)
    pairs = F.array_distinct(F.transform(live, lambda k: F.struct(k["length"].alias("length"), k["anchor"].alias("anchor"))))
    at = F.filter(F.transform("words", lambda w, i: F.when(w == F.col("pair.anchor"), i + 1)), lambda i: i.isNotNull())
    starts = F.flatten(F.transform(at, lambda a: F.sequence(F.greatest(a - F.col("pair.length") + 1, F.lit(1)), a)))
    windows = (words.withColumn("pair", F.explode(pairs))
               .select("doc_id", "words", F.col("pair.length").alias("length"), F.explode(F.array_distinct(starts)).alias("first"))
               .select("doc_id", "length", "first", shingles(F.slice("words", F.col("first"), F.col("length")), shingle_words).alias("window")))
    sought = (docs.sparkSession.createDataFrame(known, "license string, text string")
              .select("license", F.split("text", " ").alias("words"))
              .select("license", F.size("words").alias("length"), shingles(F.col("words"), shingle_words).alias("template"))
              .select("license", "length", "template", F.explode(bands(F.col("template"))).alias("band")))
    met = (windows.select("*", F.explode(bands(F.col("window"))).alias("band"))
           .join(F.broadcast(sought), ["length", "band"])
           .withColumn("shared", F.array_intersect("window", "template")))
    numbered = lambda found: F.exists(found, lambda s: s.rlike("[0-9]"))
    place = lambda s: F.array_position("window", s).cast("int")
    fits = (met.withColumn("containment", F.size("shared") / F.size("template"))
            .where((F.col("containment") >= containment) & (numbered("shared") | ~numbered("template")))
            .select("doc_id", F.struct(
                F.size("shared").alias("found"), "containment", (-F.col("first")).alias("before"), "license",
                (F.col("first") + place(F.element_at("shared", 1))).alias("start"),
                (F.col("first") + place(F.element_at("shared", -1)) + F.least(F.col("length"), F.lit(shingle_words))).alias("end")).alias("fit"))
            .groupBy("doc_id").agg(F.collect_set("fit").alias("fits")))
    better = lambda a, b: ((a["license"] != b["license"]) & (a["start"] < b["end"]) & (b["start"] < a["end"])
                           & (F.struct(b["found"], b["containment"]) > F.struct(a["found"], a["containment"])))
    best = F.filter("fits", lambda a: ~F.exists("fits", lambda b: better(a, b)))
    exact = F.filter("best", lambda a: ~F.exists("best", lambda b: b["license"].startswith(F.concat(a["license"], F.lit("-")))))
    return (fits.select("doc_id", best.alias("best")).select("doc_id", F.explode(exact).alias("fit"))
            .groupBy("doc_id", F.col("fit.license").alias("license"))
            .agg(F.max(F.struct("fit.containment", "fit.before")).alias("best"))
            .select("doc_id", "license", (-F.col("best.before") - 1).alias("first_word"), F.col("best.containment").alias("containment")))

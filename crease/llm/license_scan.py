"""License scan: ordered signature rules, tried only where a text has their keyword.

Texts are reduced to lower-case words between single spaces.  Each rule has a
keyword, a pattern over such words, a priority and a label.  Texts with a keyword
meet the rules of that keyword; where detections overlap, one that lies inside
another of equal or better priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.tables import literal_rows, read, set_aside

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that are always reported wherever their words stand together.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Names of licenses as words, as a pattern, with their label.
NAMES = {
    r"(?:gnu )?(?:general public license|gpl)": "gpl",
    r"(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl": "lgpl",
    r"(?:gnu )?affero general public license|(?:gnu )?agpl": "agpl",
    r"(?:gnu )?free documentation license|gfdl": "gfdl",
    r"apache(?: software)? license|apache": "apache",
    r"mit license|mit": "mit",
    r"(?:new |simplified |modified )?bsd(?: [234] clause)?(?: license)?": "bsd",
    r"isc license|isc": "isc",
    r"mozilla public license|mpl": "mpl",
    r"eclipse public license|epl": "epl",
    r"common development and distribution license|cddl": "cddl",
    r"boost software license|bsl": "boost",
    r"artistic license": "artistic",
    r"zlib license": "zlib",
    r"microsoft public license|ms pl": "ms-pl",
    r"european union public licen[cs]e|eupl": "eupl",
    r"open database license|odbl": "odbl",
    r"sil open font license|ofl": "ofl",
    r"python software foundation license|psf license": "psf",
    r"creative commons zero|cc0|cc 0": "cc0",
    r"(?:creative commons|cc) (?:attribution|by)": "cc-by",
    r"(?:creative commons|cc) (?:attribution|by) (?:noncommercial|non commercial|nc)": "cc-by-nc",
    r"(?:creative commons|cc) (?:attribution|by) (?:sharealike|share alike|sa)": "cc-by-sa",
    r"(?:creative commons|cc) (?:attribution|by) (?:noderivatives|no derivatives|nd)": "cc-by-nd",
    r"(?:creative commons|cc) (?:attribution|by) (?:noncommercial|non commercial|nc) (?:sharealike|share alike|sa)": "cc-by-nc-sa",
    r"(?:creative commons|cc) (?:attribution|by) (?:noncommercial|non commercial|nc) (?:noderivatives|no derivatives|nd)": "cc-by-nc-nd",
}
#: By label, phrases of which every match of the name holds one.
NAME_KEYWORDS = {
    "gpl": ["gpl", "general public license"],
    "lgpl": ["lgpl", "lesser general public license", "library general public license"],
    "agpl": ["agpl", "affero general public license"],
    "gfdl": ["gfdl", "free documentation license"],
    "apache": ["apache"],
    "mit": ["mit license"],
    "bsd": ["bsd"],
    "isc": ["isc"],
    "mpl": ["mpl", "mozilla public license"],
    "epl": ["epl", "eclipse public license"],
    "cddl": ["cddl", "common development and distribution license"],
    "boost": ["bsl", "boost software license"],
    "artistic": ["artistic license"],
    "zlib": ["zlib license"],
    "ms-pl": ["ms pl", "microsoft public license"],
    "eupl": ["eupl", "european union public"],
    "odbl": ["odbl", "open database license"],
    "ofl": ["ofl", "sil open font license"],
    "psf": ["psf license", "python software foundation license"],
    "cc0": ["cc0", "cc 0", "creative commons zero"],
} | {label: ["cc", "creative commons"] for label in NAMES.values() if label.startswith("cc-by")}
#: Ways to state a license: keyword, pattern around the name, priority (1 is best).
STATEMENTS = [
    ("licensed", r"licensed under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?(?: or later)?", 1),
    ("released", r"released under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?", 1),
    ("available", r"available under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?", 1),
    ("distributed", r"distributed under (?:the )?(?:terms of (?:the )?)?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?", 1),
    ("spdx", r"spdx license identifier (?:{name})(?: \d+(?: \d+)?)?(?: only| or later)?", 1),
    ("under", r"under (?:the |an? )?(?:{name})(?: (?:version |v)?\d+(?: \d+)?)?", 2),
]
#: Numbers that state a license right after its name: pattern and priority.  The name's keywords are theirs.
NUMBERED = [(r"(?:{name}) (?:version |v)\d+(?: \d+)?", 2), (r"(?:{name}) (?:license )?\d+ \d+", 3)]
#: Statements that name no license: keyword, pattern, priority, label.
NOTICES = [
    ("reserved", r"(?:copyright (?:c )?(?:\d+ )?(?:\S+ ){0,6})?all rights reserved", 2, "reserved"),
    ("domain", r"(?:released |placed |dedicated )?(?:in|into|to) the public domain", 2, "public-domain"),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d", 4, "copyright"),
    ("permission", r"permission is hereby granted free of charge", 2, "mit"),
    ("redistribution", r"redistribution and use in source and binary forms", 2, "bsd"),
    ("proprietary", r"proprietary and confidential", 2, "proprietary"),
]
CONFIDENCE = {1: 1.0, 2: 0.8, 3: 0.6, 4: 0.3}


def signature_rules() -> list[tuple[str, str, int, str]]:
    """All rules in order: keyword, pattern, priority, label.  Every match of a pattern holds the keyword.

    A number makes no license of "mit" alone, a common German word ("mit Version 2"); that license has no versions."""
    stated = [(keyword, form.format(name=name), priority, label)
              for keyword, form, priority in STATEMENTS for name, label in NAMES.items()]
    numbered = [(keyword, form.format(name="mit license" if label == "mit" else name), priority, label)
                for form, priority in NUMBERED for name, label in NAMES.items() for keyword in NAME_KEYWORDS[label]]
    return stated + numbered + NOTICES


def _count(text: Column, what: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(what), F.lit("")))


def _spans(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Detections by place: key, first and last word, priority, label and rule number."""
    # A text's words are counted between its matches, match by match.
    parts = (texts.join(rules, "keyword")
             .withColumn("hits", F.regexp_extract_all("norm", F.col("pattern"), F.lit(0))).where(F.size("hits") > 0)
             .select("key", "rule", "priority", "label",
                     F.posexplode(F.arrays_zip("hits", F.split("norm", F.col("pattern")).alias("gaps")))
                     .alias("place", "part")).where("part.hits IS NOT NULL"))
    gap, words = _count(F.col("part.gaps"), " "), _count(F.col("part.hits"), " ") + 1
    before = Window.partitionBy("key", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # The gap before a match has one space more than words, save that each match ends without one.
    start = F.coalesce(F.sum(gap + words - 1).over(before), F.lit(0)) + gap - 1
    return parts.select("key", "rule", "priority", "label", start.alias("start"), (start + words - 1).alias("end"))


def _outermost(spans: DataFrame) -> DataFrame:
    """Spans that lie in no other span of equal or better priority; of equal spans the first rule's stays."""
    earlier = (Window.partitionBy("key").orderBy("start", F.desc("end"), "priority", "rule")
               .rowsBetween(Window.unboundedPreceding, -1))
    reach = [F.max(F.when(F.col("priority") <= p, F.col("end"))).over(earlier) for p in CONFIDENCE]
    return (spans.withColumn("reach", F.element_at(F.array(*reach), F.col("priority")))
            .where("reach IS NULL OR reach < end").drop("reach"))


def scan_licenses(docs: DataFrame, rules: DataFrame, text: str = "text") -> DataFrame:
    """Add word and phrase counts, labels and a score to every row of ``docs``.

    ``rules`` has keyword, pattern, priority (1 to 4), label and a unique rule number.
    Null texts count as empty.  A text without phrases has null first and last words,
    empty labels and score 0; the score is the confidence of its best detection.
    Equal texts are scanned once.  Columns of ``docs`` with added names are replaced."""
    docs, restored = set_aside(docs, [text])
    keywords = F.array(*(F.lit(k) for k in sorted({r[0] for r in signature_rules()})))
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS, " "))
    phrase = f"(?<= )(?:{'|'.join(BASE_PHRASES)})(?= )"
    norm, n_base = F.col("_norm"), F.col("n_base")
    to_last = F.regexp_extract("_norm", f"(?s)^(.*){phrase}", 1)
    to_first = F.regexp_extract("_norm", f"(?s)^(.*?){phrase}", 1)
    found = F.array_compact(F.array(*(F.when(F.contains(norm, F.lit(f" {p} ")), F.lit(label))
                                      for p, label in BASE_PHRASES.items())))
    # One number, an id most likely, tells copies of a text apart.
    spread = [text, *[f.name for f in docs.schema.fields if isinstance(f.dataType, T.NumericType)][:1]]
    counted = (docs.withColumn("_norm", F.when(words == "", F.lit(" ")).otherwise(F.concat(F.lit(" "), words, F.lit(" "))))
               .withColumn("_base", found)
               .withColumn("_has", F.rlike("_norm", F.lit(f" (?:{'|'.join(sorted({r[0] for r in signature_rules()}))}) ")))
               .withColumns({
                   "n_words": (_count(norm, " ") - 1).cast("long"),
                   "n_base": F.when(F.size("_base") > 0, F.regexp_count("_norm", F.lit(phrase))).otherwise(0).cast("long"),
                   "first_word": F.when(F.size("_base") > 0, _count(to_first, " ") - 1).cast("long"),
                   "last_word": F.when(F.size("_base") > 0, _count(to_last, " ") - 1).cast("long"),
                   # Texts without a keyword match nothing; their keys only spread them over tasks.
                   "_key": F.when(F.col("_has"), F.sha2("_norm", 256)).otherwise(F.xxhash64(*spread).cast("string"))}))
    texts = (counted.where("_has").select(F.col("_key").alias("key"), norm.alias("norm")).dropDuplicates(["key"])
             .withColumn("keyword", F.explode(F.filter(
                 keywords, lambda k: F.contains(F.col("norm"), F.concat(F.lit(" "), k, F.lit(" ")))))))
    confidence = F.element_at(F.array(*(F.lit(c) for c in CONFIDENCE.values())), F.col("priority"))
    labelled = (_outermost(_spans(texts, rules)).groupBy(F.col("key").alias("_key"))
                .agg(F.collect_set("label").alias("_labels"), F.max(confidence).alias("_score")))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    empty = F.array().cast("array<string>")
    return restored(counted.join(labelled, "_key", "left")
                    .withColumns({"base_labels": joined(F.col("_base")),
                                  "labels": joined(F.concat("_base", F.coalesce("_labels", empty))),
                                  "score": F.coalesce("_score", F.when(n_base > 0, CONFIDENCE[3]), F.lit(0.0))})
                    .drop("_norm", "_base", "_has", "_key", "_labels", "_score"))


def scan_document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Scan every document: word and phrase counts, places, labels and score."""
    rules = [(i, k, f"(?<= )(?:{p})(?= )", q, label) for i, (k, p, q, label) in enumerate(signature_rules())]
    table = literal_rows(spark, rules, ["rule", "keyword", "pattern", "priority", "label"])
    return scan_licenses(read(spark, base, "documents").select("doc_id", "text"), table).drop("text")

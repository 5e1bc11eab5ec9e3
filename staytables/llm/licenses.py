"""License notices in texts, found by ordered signature rules.

A rule is a regular expression over the words of a text. It runs only where its
keyword occurs, and texts without any keyword are not searched at all. Where
detections overlap, a rule that lies within a stronger or equal detection is
suppressed, so that "Apache License, Version 2.0" is not also a plain mention.

Everything is column expressions; no Python runs on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staytables.llm.text import ascii_lower

#: A word is a run of these; the ranges leave out ASCII signs and white space.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What lies between words.
GAP = WORD.replace("^", "")

#: Phrases that always count, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licenses: label, keyword that gates its rules, and its name as words. Every
#: way to write the name holds the keyword, which starts with a word.
#: "(?: x)?" marks words that may be left out.
LICENSES = [
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("0bsd", "0bsd", "0bsd"),
    ("afl-3.0", "academic free license", "academic free license(?: version)?(?: v)? ?3(?: 0)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version| v)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license(?: version| v)? ?2(?: 0)?"),
    ("apache-2.0", "apache", "apache 2(?: 0)?(?: license)?"),
    ("artistic-2.0", "artistic license", "artistic license(?: version)? 2(?: 0)?"),
    ("artistic", "artistic license", "artistic license"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-2-clause", "freebsd", "freebsd(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
    ("bsl-1.0", "boost software license", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source license", "business source license(?: version)?(?: 1 1)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons", "creative commons zero(?: 1 0)?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative|ativ)?s?(?: works)?"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative|ativ)?s?(?: works)?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons", "creative commons attribution"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cddl", "common development and distribution license", "common development and distribution license"),
    ("cecill", "cecill", "cecill(?: [bc])?"),
    ("cpl-1.0", "common public license", "common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational community license", "educational community license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)? 2(?: 0)?"),
    ("epl", "eclipse", "eclipse public license"),
    ("eupl", "european union public licen", "european union public licen[sc]e(?: version)?(?: 1 [012])?"),
    ("gfdl", "free documentation license", "(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("gpl-2.0", "general public license", "(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "general public license", "(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl", "gnu", "gnu (?:gpl|general public license)"),
    ("isc", "isc license", "isc license"),
    ("lgpl-2.1", "general public license", "(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "general public license", "(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "general public license", "(?:gnu )?(?:lesser|library) general public license"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("lppl", "latex project public license", "latex project public license"),
    ("mit-0", "mit no attribution", "mit no attribution"),
    ("mit", "mit licen", "mit licen[sc]e"),
    ("mit", "expat license", "expat license"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version| v)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)? 2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public license"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ms-rl", "microsoft", "microsoft reciprocal license"),
    ("ncsa", "illinois", "university of illinois(?: ncsa)? open source license"),
    ("odbl", "database license", "open (?:data commons open )?database license"),
    ("odc-by", "open data commons", "open data commons attribution license"),
    ("ofl-1.1", "open font license", "(?:sil )?open font license(?: version)?(?: 1 [01])?"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m| s)?"),
    ("osl-3.0", "open software license", "open software license(?: version| v)? ?3(?: 0)?"),
    ("php", "php license", "php license(?: version)?(?: 3 0[01]?)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("psf", "python software foundation license", "python software foundation license"),
    ("public-domain", "the public domain", "(?:released|dedicated|placed) (?:in|to|into) the public domain"),
    ("ruby", "ruby license", "ruby license"),
    ("sspl-1.0", "server side public license", "server side public license(?: version)?(?: 1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive license", "universal permissive license(?: version| v)?(?: 1 0)?"),
    ("w3c", "w3c", "w3c software(?: notice)?(?: and)? license"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", "zlib(?: libpng)? license"),
    ("zpl", "zope", "zope public license(?: version)?(?: 2 [01])?"),
]

#: Sentences of license texts themselves: label, keyword, words.
TEXTS = [
    ("apache-2.0", "unless required by applicable law", "unless required by applicable law or agreed to in writing"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("gpl", "you can redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("proprietary", "all rights reserved", "all rights reserved"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
]

#: Ways to state a license around its name, strongest first: weight and words ("{}" is the name).
FORMS = [
    (0.95, "spdx license identifier {}"),
    (0.9, "(?:licen[sc]ed|released|available|distributed|published|provided)(?: to you)? under (?:the )?(?:terms of )?(?:the )?{}"),
    (0.9, "licen[sc]e {}"),
    (0.6, "{}"),
]
START, END = "\x01", "\x02"


def signature_rules() -> list[tuple[str, float, str, str, bool]]:
    """(label, weight, keyword, pattern, base) of every rule; base phrases are never suppressed."""
    rules = [(label, 1.0, phrase, phrase, True) for phrase, label in BASE_PHRASES.items()]
    rules += [(label, weight, word, form.format(name), False) for label, word, name in LICENSES for weight, form in FORMS]
    rules += [(label, 0.8, word, words, False) for label, word, words in TEXTS]
    return [(label, weight, f" {word}", f" ({pattern})(?= )", base) for label, weight, word, pattern, base in rules]


def keyword_gate(keywords: set[str]) -> str:
    """Pattern of the texts whose words hold any keyword, whatever their case and the signs between them."""
    by_letter: dict[str, list[str]] = {}
    for keyword in sorted(k.strip() for k in keywords):
        by_letter.setdefault(keyword[0], []).append(keyword[1:].replace(" ", GAP))
    return f"(?i)(?:^|{GAP[:-1]})(?:" + "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items()) + ")"


def _detections(words: Column, rules: Column) -> Column:
    """Array of (start, -end, weight, label, base) of all rules' matches, in words from 0."""

    def of_rule(rule: Column) -> Column:
        marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f" {START}$1{END}")), " ")
        # The text begins with a space, so the first piece is empty and word i is piece i + 1.
        place = F.transform(marked, lambda w, i: F.struct((i - 1).alias("at"), w.alias("word")))
        starts = F.filter(place, lambda p: F.startswith(p["word"], F.lit(START)))
        ends = F.filter(place, lambda p: F.endswith(p["word"], F.lit(END)))
        return F.zip_with(starts, ends, lambda a, b: F.struct(
            a["at"].cast("long").alias("start"), (-b["at"]).cast("long").alias("end"), (-rule["weight"]).alias("weight"), rule["label"].alias("label"), rule["base"].alias("base")
        ))

    return F.flatten(F.transform(F.filter(rules, lambda r: F.contains(words, r["keyword"])), of_rule))


def _labels(found: Column) -> Column:
    """Labels that stay, and the best weight, from detections sorted by start and length."""
    first = F.struct(F.array().cast("array<string>").alias("labels"), F.lit(1).cast("long").alias("end"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("best"))

    def step(state: Column, one: Column) -> Column:
        inside = (one["end"] >= state["end"]) & (one["weight"] >= state["weight"]) & ~one["base"]
        wider = one["end"] < state["end"]
        return F.struct(
            F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(one["label"]))).alias("labels"),
            F.when(wider, one["end"]).otherwise(state["end"]).alias("end"),
            F.when(wider, one["weight"]).otherwise(state["weight"]).alias("weight"),
            F.when(inside, state["best"]).otherwise(F.greatest(state["best"], -one["weight"])).alias("best"),
        )

    return F.aggregate(F.array_sort(found), first, step)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its license notices.

    n_words counts the text's words (A-Z lower-cased); n_base counts the places
    of the base phrases, first_word and last_word are the smallest and largest
    word at which one starts, and base_labels names them. labels adds what the
    other rules found, and score is the strongest rule's weight, 0 without any.
    Null and empty texts have no words and no notices. Repeated rows are each
    answered; an empty table gives no rows; other columns are ignored.
    """
    rules = signature_rules()
    table = F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("weight"), F.lit(c).alias("keyword"), F.lit(d).alias("pattern"), F.lit(e).alias("base")) for a, b, c, d, e in rules
    ])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Most texts hold no keyword; their words are counted but never put together.
    gate = text.rlike(keyword_gate({keyword for _, _, keyword, _, _ in rules}))
    rows = docs.select(F.col("doc_id").cast("long"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(gate, text).alias("text"))
    joined = F.concat(F.lit(" "), F.array_join(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(0)), " "), F.lit(" "))
    none = F.array().cast("array<struct<start:bigint,end:bigint,weight:double,label:string,base:boolean>>")
    rows = rows.select("doc_id", "n_words", F.when(F.col("text").isNotNull(), joined).alias("words"))
    rows = rows.select("doc_id", "n_words", F.when(F.col("words").isNotNull(), _detections(F.col("words"), table)).otherwise(none).alias("found"))
    rows = rows.withColumn("base", F.filter("found", lambda f: f["base"])).withColumn("kept", F.when(F.size("found") > 0, _labels(F.col("found"))))
    starts = F.transform("base", lambda f: f["start"])
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(F.transform("base", lambda f: f["label"])).alias("base_labels"),
        F.coalesce(names(F.col("kept.labels")), F.lit("")).alias("labels"),
        F.coalesce(F.col("kept.best"), F.lit(0.0)).alias("score"),
    )

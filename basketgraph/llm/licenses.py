"""Find license notices in texts with ordered signature rules.

A text is reduced to its words, in lower case with one space between them. Every
rule is a regular expression over that form, tried only where keywords occur that
every match of it has. Where detections overlap, one that lies inside another of
the same or a higher priority is dropped, so "lesser general public license" is
not also reported as the general one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketgraph.llm.words import text_blocks


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    near: bytes
    pattern: re.Pattern
    priority: int
    confidence: float


#: Phrases whose every occurrence counts, with their labels.
PHRASES = (
    (b"under the mit license", "mit"),
    (b"apache license version 2", "apache-2"),
    (b"cc by nc", "cc-by-nc"),
)

#: Label, keywords and name of each license, as a pattern over lower-case words.
#: Every match of the name has a word that begins with one of the keywords.
NAMES = r"""
mit | mit/expat/x11 | (?:the )?(?:mit|expat|mit x11|x11)
mit-0 | attribution | mit no attribution
apache-1.1 | apache | apache(?: software)? license (?:version |v ?)?1 1|apache 1 1
apache-2 | apache | apache(?: software)? license (?:version |v ?)?2(?: 0)?|apache 2(?: 0)?
gpl-2 | general | (?:gnu )?general public license (?:version |v ?)2(?: 0)?
gpl-3 | general | (?:gnu )?general public license (?:version |v ?)3(?: 0)?
gpl | general | (?:gnu )?general public license
gpl-2 | gpl | (?:gnu )?gpl ?v? ?2(?: 0)?
gpl-3 | gpl | (?:gnu )?gpl ?v? ?3(?: 0)?
gpl-2 | gplv2 | gplv2
gpl-3 | gplv3 | gplv3
lgpl-2 | lesser/library | (?:gnu )?(?:lesser|library) general public license (?:version |v ?)2(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license (?:version |v ?)2 1
lgpl-3 | lesser | (?:gnu )?lesser general public license (?:version |v ?)3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl | library | (?:gnu )?library general public license
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?v? ?2 1
lgpl-3 | lgpl | (?:gnu )?lgpl ?v? ?3(?: 0)?
agpl-3 | affero | (?:gnu )?affero general public license(?: (?:version |v ?)3(?: 0)?)?
agpl-3 | agpl | (?:gnu )?agpl ?v? ?3(?: 0)?
gfdl | documentation | (?:gnu )?free documentation license(?: (?:version |v ?)1 [123])?
bsd-2 | bsd/freebsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)
bsd-3 | bsd | (?:modified bsd|new bsd|revised bsd|bsd 3 clause|3 clause bsd)
bsd-4 | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)
bsd-0 | bsd/0bsd | (?:zero clause bsd|bsd zero clause|0 ?bsd)
bsd | bsd | bsd(?: style)?
isc | isc | isc
mpl-1.1 | mozilla | mozilla public license (?:version |v ?)?1 1
mpl-2 | mozilla | mozilla public license (?:version |v ?)?2(?: 0)?
mpl | mozilla | mozilla public license
mpl-2 | mpl | mpl ?v? ?2(?: 0)?
epl-1 | eclipse | eclipse public license (?:version |v ?)?1(?: 0)?
epl-2 | eclipse | eclipse public license (?:version |v ?)?2(?: 0)?
epl | eclipse | eclipse public license
edl-1 | eclipse | eclipse distribution license(?: (?:version |v ?)?1(?: 0)?)?
cddl-1 | cddl | cddl(?: ?v? ?1 [01])?
cddl-1 | distribution | common development and distribution license(?: (?:version |v ?)?1 [01])?
cpl-1 | common | common public license(?: (?:version |v ?)?1(?: 0)?)?
ipl-1 | ibm | ibm public license(?: (?:version |v ?)?1(?: 0)?)?
eupl-1.1 | european | european union public licen[cs]e (?:version |v ?)?1 1
eupl-1.2 | european | european union public licen[cs]e (?:version |v ?)?1 2
eupl | eupl | eupl(?: ?v? ?1 [012])?
artistic-1 | artistic | artistic license 1(?: 0)?
artistic-2 | artistic | artistic license (?:version |v ?)?2(?: 0)?
artistic | artistic | artistic license
perl | perl | same terms as perl(?: 5)?(?: itself)?
psf-2 | python | python software foundation license(?: version 2)?
python-2 | python | python license(?: 2 0)?
ruby | ruby | ruby license
php-3 | php | php license(?: (?:version |v ?)?3 0[01]?)?
zlib | zlib | zlib(?: libpng)?
libpng | libpng | libpng
boost-1 | boost | boost software license(?: (?:version |v ?)?1(?: 0)?)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
cc0-1 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1 | zero | creative commons zero(?: v? ?1 0)?
cc-by | cc | cc by(?: [1234] 0)?
cc-by-sa | cc | cc by sa(?: [1234] 0)?
cc-by-nd | cc | cc by nd(?: [1234] 0)?
cc-by-nc | cc | cc by nc(?: [1234] 0)?
cc-by-nc-sa | cc | cc by nc sa(?: [1234] 0)?
cc-by-nc-nd | cc | cc by nc nd(?: [1234] 0)?
cc-by | creative | creative commons attribution(?: [1234] 0)?
cc-by-sa | creative | creative commons attribution share ?alike(?: [1234] 0)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s(?: [1234] 0)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: [1234] 0)?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike(?: [1234] 0)?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] 0)?
odbl-1 | database | open (?:data commons open )?database license(?: (?:v ?)?1 0)?
odc-by-1 | commons | open data commons attribution license
pddl-1 | dedication | (?:open data commons )?public domain dedication and license
ogl-3 | government | open government licen[cs]e(?: v? ?3 0)?
ofl-1.1 | font | (?:sil )?open font license(?: (?:version |v ?)?1 [01])?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)?
afl-3 | academic | academic free license(?: (?:version |v ?)?[123] [01])?
osl-3 | open | open software license(?: (?:version |v ?)?[123] [01])?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
apsl-2 | apple | apple public source license(?: 2 0)?
upl-1 | universal | universal permissive license(?: (?:v ?)?1 0)?
blueoak-1 | blue | blue oak model license(?: 1 0 0)?
mulan-2 | mulan | mulan (?:psl|permissive software license)(?: v?2)?
cecill-2 | cecill | cecill(?: free software license)?(?: v? ?2 [01])?
vim | vim | vim license
openssl | openssl | openssl license
curl | curl | curl license
postgresql | postgresql | postgresql license
sleepycat | sleepycat | sleepycat license
zpl-2 | zope | zope public license(?: (?:version |v ?)?2 [01])?
w3c | w3c | w3c software(?: notice and)? license
unicode | unicode | unicode (?:license|terms of use)
intel | intel | intel open source license
bsl-1 | business | business source license(?: 1 1)?
sspl-1 | server | server side public license(?: (?:version |v ?)?1)?
elastic-2 | elastic | elastic license(?: 2 0)?
commons-clause | clause | commons clause
openrail | openrail/open rail | (?:creativeml |bigscience )?open ?rail(?: [ms])?
llama | llama | llama [1234](?: [0-9])? community license
"""

#: Ways to name a license: keyword, words around the name, priority and confidence.
FORMS = (
    (b" spdx ", r"spdx license identifier (?:{})", 3, 1.0),
    (
        b" under ",
        r"(?:(?:licen[cs]ed|released|distributed|available|published|provided)"
        r" under (?:the )?(?:terms of )?|under (?:the )?terms of )(?:the )?(?:{})(?: licen[cs]e)?",
        2,
        0.95,
    ),
    (b" licen", r"licen[cs]e (?:is )?(?:{})", 2, 0.9),
    (b" licen", r"(?:{}) licen[cs]e", 1, 0.8),
)
#: The last form for names that have the word license themselves.
FULL_NAME = r"(?:{})"
#: Keywords of such names that also have a way of writing without a word in "licen".
ALONE = ("apache", "unlicense", "mulan", "cecill", "unicode")

#: Identifiers that are a notice without any word around them: label, keyword and pattern.
IDENTIFIERS = r"""
gpl-2 | gpl | gpl v?2(?: 0)?(?: or later| only)?
gpl-3 | gpl | gpl v?3(?: 0)?(?: or later| only)?
lgpl-2.1 | lgpl | lgpl v?2 1(?: or later| only)?
lgpl-3 | lgpl | lgpl v?3(?: 0)?(?: or later| only)?
agpl-3 | agpl | agpl v?3(?: 0)?(?: or later| only)?
bsd-2 | bsd | bsd 2 clause
bsd-3 | bsd | bsd 3 clause
mpl-2 | mpl | mpl 2 0
cc-by | cc | cc by [1234] 0
cc-by-sa | cc | cc by sa(?: [1234] 0)?
cc-by-nd | cc | cc by nd(?: [1234] 0)?
cc-by-nc | cc | cc by nc [1234] 0
cc-by-nc-sa | cc | cc by nc sa(?: [1234] 0)?
cc-by-nc-nd | cc | cc by nc nd(?: [1234] 0)?
"""

#: Texts of licenses and notices that don't need a name: label, keyword, pattern, priority, confidence.
TEXTS = (
    ("mit", b"permission", r"permission is hereby granted free of charge to any person obtaining a copy", 4, 1.0),
    ("isc", b"permission", r"permission to use copy modify and or distribute this software for any purpose", 4, 1.0),
    ("bsd", b"redistribution", r"redistribution and use in source and binary forms with or without modification", 4, 0.95),
    ("gpl", b"redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public license", 4, 1.0),
    ("lgpl", b"redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public license", 4, 1.0),
    ("agpl-3", b"redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public license", 4, 1.0),
    ("unlicense", b"unencumbered", r"this is free and unencumbered software released into the public domain", 4, 1.0),
    ("wtfpl", b"what", r"do what the f\w+ you want to public license", 4, 1.0),
    ("zlib", b"warranty", r"this software is provided as is without any express or implied warranty in no event", 4, 0.8),
    ("boost-1", b"permission", r"permission is hereby granted free of charge to any person or organization obtaining a copy", 4, 1.0),
    ("public-domain", b"domain", r"(?:in|into|to) the public domain", 0, 0.7),
    ("proprietary", b"reserved", r"all rights reserved", 0, 0.5),
    ("proprietary", b"confidential", r"proprietary and confidential", 0, 0.8),
    ("copyright", b"copyright", r"copyright (?:c )?(?:19|20)[0-9][0-9]", 0, 0.4),
)

_IDENTIFIERS = [tuple(line.split(" | ")) for line in IDENTIFIERS.strip().splitlines()]

#: A text without any of these has no detection.
_SIGNS = tuple(
    dict.fromkeys(
        [near for near, *_ in FORMS]
        + [b" " + word.encode() for word in (*ALONE, *(keyword for _, keyword, _ in _IDENTIFIERS))]
        + [b" " + text[1] for text in TEXTS]
    )
)

_NOT_WORDS = bytes(c for c in range(128) if not (48 <= c <= 57 or 97 <= c <= 122 or 65 <= c <= 90))
_TO_WORDS = bytes.maketrans(
    _NOT_WORDS + bytes(range(65, 91)), b" " * len(_NOT_WORDS) + bytes(range(97, 123))
)


def license_rules() -> list[Rule]:
    """Every license name in every form, and the license texts."""
    rules = []
    for line in NAMES.strip().splitlines():
        label, keywords, name = line.split(" | ")
        for near, form, priority, confidence in FORMS:
            if priority == 1 and "licen" in name:
                form, near = FULL_NAME, b" " if keywords in ALONE else near
            pattern = re.compile(rf"(?<= ){form.format(name)}(?= )".encode())
            words = tuple(b" " + k.encode() for k in keywords.split("/"))
            rules.append(Rule(label, words, near, pattern, priority, confidence))
    identifiers = [(label, keyword.encode(), name, 1, 0.8) for label, keyword, name in _IDENTIFIERS]
    for label, keyword, text, priority, confidence in (*TEXTS, *identifiers):
        pattern = re.compile(rf"(?<= ){text}(?= )".encode())
        rules.append(Rule(label, (b" " + keyword,), b" ", pattern, priority, confidence))
    return rules


def only_words(text: bytes) -> bytes:
    """Lower-case words with one space around each; a word is letters, digits and non-ASCII characters."""
    return b" " + b"".join(w + b" " for w in text.translate(_TO_WORDS).split(b" ") if w)


class WordNumbers:
    """Tells how many spaces are before a place of a text; places are asked for in order, so each is counted once."""

    def __init__(self, text: bytes):
        self.text, self.place, self.spaces = text, 0, 0

    def before(self, place: int) -> int:
        self.spaces += self.text.count(b" ", self.place, place)
        self.place = place
        return self.spaces


def phrase_places(text: bytes) -> list[tuple[str, int, int]]:
    """Every place of the standard phrases: label, first word and the word after."""
    found = []
    for phrase, label in PHRASES:
        at, numbers = text.find(b" " + phrase + b" "), WordNumbers(text)
        while at >= 0:
            start = numbers.before(at)
            found.append((label, start, start + phrase.count(b" ") + 1))
            at = text.find(b" " + phrase + b" ", at + 1)
    return found


def detections(text: bytes, rules: list[Rule]) -> list[tuple[str, int, int, float]]:
    """What the rules find, without detections inside others of the same or a higher priority."""
    has: dict[bytes, bool] = {}

    def occurs(word: bytes) -> bool:
        if word not in has:
            has[word] = word in text
        return has[word]

    if not any(map(occurs, _SIGNS)):
        return []
    found = [
        (m.start(), -m.end(), -rule.priority, rule)
        for rule in rules
        if occurs(rule.near) and any(map(occurs, rule.keywords))
        for m in rule.pattern.finditer(text)
    ]
    kept: list[tuple[str, int, int, float]] = []
    # By place, the longest first: all that can hold a detection come before it.
    around: list[tuple[int, int]] = []
    numbers = WordNumbers(text)
    for start, end, priority, rule in sorted(found, key=lambda d: d[:3]):
        stop = -end
        around = [(s, p) for s, p in around if s > start]
        if any(s >= stop and p <= priority for s, p in around):
            continue
        around.append((stop, priority))
        first = numbers.before(start) - 1
        kept.append((rule.label, first, first + text.count(b" ", start, stop) + 1, rule.confidence))
    return kept


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = license_rules()
    kind = pa.list_(
        pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("confidence", pa.float64())])
    )
    for rows, data, offsets in text_blocks(batches):
        words, phrases, found = [], [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            text = only_words(data[a:b].tobytes())
            words.append(text.count(b" ") - 1)
            names = ("label", "start", "stop", "confidence")
            phrases.append([dict(zip(names, (*p, 1.0))) for p in phrase_places(text)])
            found.append([dict(zip(names, d)) for d in detections(text, rules)])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(words, pa.int64()), pa.array(phrases, kind), pa.array(found, kind)],
            names=["id", "n_words", "phrases", "detections"],
        )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Detect license notices in every text.

    Returns the id, ``n_words``, ``phrases`` (every place of the standard phrases)
    and ``detections`` (what the rules found), both arrays of ``label``, ``start``
    and ``stop`` (word numbers from 0, stop excluded) and ``confidence``. One row
    for each row of ``docs``; a null text has no words. Other columns are ignored.
    """
    found = "array<struct<label: string, start: long, stop: long, confidence: double>>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(
        _scan, f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, phrases {found}, detections {found}"
    )
    return out.withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each text of ``documents``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    standard phrases, ``labels`` also of what the rules found. ``score`` is the
    confidence that the text has a license notice at all.
    """

    def listed(*arrays: str) -> Column:
        labels = F.concat(*(F.col(f"{a}.label") for a in arrays))
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    doubts = F.transform(F.concat("phrases.confidence", "detections.confidence"), lambda c: 1 - c)
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        listed("phrases").alias("base_labels"),
        listed("phrases", "detections").alias("labels"),
        (1 - F.aggregate(doubts, F.lit(1.0), lambda x, y: x * y)).alias("score"),
    )

"""Licence recognition by sentences and rules.

A text is split into sentences, each sentence is normalised, and known licence
sentences get an identifier.  The identifiers, in the order of the text, are then
matched against ordered rules: more specific rules come first, and what a rule has
explained is not explained again by a later one.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import ascii_lower, table

_CC_BY = r"\b(cc|creative commons) (by|attribution) "

#: Patterns of normalised licence sentences and their identifiers; the first that fits
#: counts.  Normalised text has lower-case letters, digits and single spaces only.
SENTENCES = (
    (_CC_BY + r"(nc|non ?commercial) (sa|share ?alike)\b", "ccbyncsa"),
    (_CC_BY + r"(nc|non ?commercial) (nd\b|no ?deriv)", "ccbyncnd"),
    (_CC_BY + r"(nc|non ?commercial)\b", "ccbync"),
    (_CC_BY + r"(nd\b|no ?deriv)", "ccbynd"),
    (_CC_BY + r"(sa|share ?alike)\b", "ccbysa"),
    # In other sentences "cc by" may speak of mail.
    (r"\bcreative commons attribution\b|\bcc by( [0-9]| licen[sc]e|$)|\b(licen[sc]ed?|under|available|published) .*\bcc by\b", "ccby"),
    (r"\bcc0\b|public domain dedication", "cc0"),
    (r"licensed under the apache licen[sc]e( version)? 2( 0)?\b", "apache2"),
    (r"you may not use this file except in compliance with the licen[sc]e", "apachecompliance"),
    (r"distributed on an as is basis without warranties or conditions of any kind", "apachewarranty"),
    (r"\b(gnu )?affero general public licen[sc]e", "agpl3"),
    (r"\bgnu (lesser|library) general public licen[sc]e", "lgpl"),
    (r"\bgnu general public licen[sc]e.*version 3.*(or|any) later", "gpl3plus"),
    (r"\bgnu general public licen[sc]e.*version 2.*(or|any) later", "gpl2plus"),
    (r"\bgnu general public licen[sc]e.*version 3", "gpl3"),
    (r"\bgnu general public licen[sc]e.*version 2", "gpl2"),
    (r"\bgnu general public licen[sc]e", "gpl"),
    (r"^(either )?version 3( 0)? of the licen[sc]e.* any later", "version3plus"),
    (r"^(either )?version 2( [01])? of the licen[sc]e.* any later", "version2plus"),
    (r"^version 3( 0)? of the licen[sc]e", "version3"),
    (r"^version 2( [01])? of the licen[sc]e", "version2"),
    (r"(released|licensed|available|distributed) under the (terms of the )?mit licen[sc]e|^the mit licen[sc]e", "mit"),
    (r"^permission is hereby granted free of charge to any person obtaining a copy", "mitgrant"),
    (r"^the above copyright notice and this permission notice shall be included", "mitnotice"),
    (r"^redistribution and use in source and binary forms", "bsdgrant"),
    (r"^redistributions of source code must retain", "bsdsource"),
    (r"^redistributions in binary form must reproduce", "bsdbinary"),
    (r"^neither the name of .* may be used to endorse", "bsdendorse"),
    (r"under the (3 clause |new |modified )bsd licen[sc]e", "bsd3"),
    (r"under the (2 clause |simplified )?bsd licen[sc]e", "bsd2"),
    (r"mozilla public licen[sc]e.*2 0", "mpl2"),
    (r"^permission to use copy modify and or distribute this software for any purpose", "iscgrant"),
    (r"^(c )?(copyright .*)?all rights reserved$", "reserved"),
)

#: Short names after an SPDX tag, normalised, and their identifiers; one tag can name several.
#: Creative Commons names are found by the sentences above.
SPDX = (
    (r"\bapache 2 0\b", "apache2"), (r"\bbsd 3 clause\b", "bsd3"), (r"\bbsd 2 clause\b", "bsd2"), (r"\bmit\b(?! 0)", "mit"),
    (r"\bisc\b", "iscgrant"), (r"\bagpl 3 0\b", "agpl3"), (r"\blgpl [23]\b", "lgpl"),
    (r"\bgpl 3 0 or later\b", "gpl3plus"), (r"\bgpl 2 0 or later\b", "gpl2plus"),
    (r"\bgpl 3 0\b(?! or later)", "gpl3"), (r"\bgpl 2 0\b(?! or later)", "gpl2"), (r"\bmpl 2 0\b", "mpl2"),
)

#: Licences and the identifier sequences that give them away, most specific first.  A
#: version can follow in a sentence of its own, and notices name the GPL again at their end.
RULES = (
    ("Apache-2.0", r"apache2,(apachecompliance,)?(apachewarranty,)?|apachecompliance,apachewarranty,"),
    ("BSD-3-Clause", r"bsdgrant,bsdsource,bsdbinary,bsdendorse,|bsd3,"),
    ("BSD-2-Clause", r"bsdgrant,bsdsource,bsdbinary,|bsd2,"),
    ("MIT", r"(mit,)?mitgrant,(mitnotice,)?|mit,"),
    ("ISC", r"iscgrant,"),
    ("AGPL-3.0", r"agpl3,(version3(plus)?,)?"),
    ("LGPL", r"lgpl,(version[23](plus)?,)?"),
    ("GPL-3.0-or-later", r"(gpl3plus,|gpl,version3plus,)(gpl,)*"),
    ("GPL-2.0-or-later", r"(gpl2plus,|gpl,version2plus,)(gpl,)*"),
    ("GPL-3.0-only", r"(gpl3,|gpl,version3,)(gpl,)*"),
    ("GPL-2.0-only", r"(gpl2,|gpl,version2,)(gpl,)*"),
    ("GPL", r"gpl,"),
    ("MPL-2.0", r"mpl2,"),
    ("CC-BY-NC-SA", r"ccbyncsa,"),
    ("CC-BY-NC-ND", r"ccbyncnd,"),
    ("CC-BY-NC", r"ccbync,"),
    ("CC-BY-ND", r"ccbynd,"),
    ("CC-BY-SA", r"ccbysa,"),
    ("CC-BY", r"ccby,"),
    ("CC0-1.0", r"cc0,"),
    ("All-rights-reserved", r"reserved,"),
)

#: Every known sentence holds one of these, so other texts are not split at all.
_HINT = r"(?i)licen[sc]e|\bcc[ -]by|\bcc0\b|creative commons|public domain|rights reserved|permission |redistribution|neither the name"
#: Capitalised words inside licence names; a line that starts with one goes on with the sentence.
_WRAPPED = r"(?:Licen[cs]e|GNU|General|Lesser|Library|Affero|Public|Software Foundation|Foundation|Version|Commons|Attribution|International)\b"
_SENTENCE_END = (
    r"(?<=[.!?;:])(?<!\b[vV]\.)(?<!License-Identifier:)[\s\"')]+"
    rf"|[\r\n]+[\s*#/-]*+(?=[A-Z])(?!{_WRAPPED})|\n\s*\n"
)
_SPDX_TAG = r"SPDX-License-Identifier:([^\r\n]*)"


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits, all else as single spaces."""
    return F.trim(F.regexp_replace(ascii_lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order; null if it has none."""

    def tagged(sentence: Column) -> Column:
        names = normalised(F.regexp_replace(F.regexp_extract(sentence, _SPDX_TAG, 1), r"\+", " or later"))
        return F.array(*(F.when(names.rlike(pattern), F.lit(name)) for pattern, name in SPDX))

    def known(sentence: Column) -> Column:
        plain = normalised(sentence)
        found = F.when(plain.rlike(SENTENCES[0][0]), F.lit(SENTENCES[0][1]))
        for pattern, name in SENTENCES[1:]:
            found = found.when(plain.rlike(pattern), F.lit(name))
        return F.when(sentence.contains("SPDX-"), F.concat(tagged(sentence), F.array(found))).otherwise(F.array(found))

    hinted = F.filter(F.split(text, _SENTENCE_END), lambda s: s.rlike(_HINT))
    found = F.filter(F.flatten(F.transform(hinted, known)), lambda i: i.isNotNull())
    return F.when(text.rlike(_HINT) & (F.size(found) > 0), found)


def scan(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids`` and ``licenses``, both arrays and empty where nothing is found.

    Null and empty texts have no licence.  Columns of ``docs`` with these names are replaced.
    """
    found = docs.withColumn("sentence_ids", F.coalesce(sentence_ids(F.col(text_col)), F.array().cast("array<string>")))
    rest = F.concat(F.array_join("sentence_ids", ","), F.lit(","))
    licences = []
    for name, pattern in RULES:
        licences.append(F.when(rest.rlike(rf"(^|,)({pattern})"), F.lit(name)))
        rest = F.regexp_replace(rest, rf"(?<![a-z0-9])({pattern})", ",")
    named = F.filter(F.array(*licences), lambda x: x.isNotNull())
    return found.withColumn("licenses", F.when(F.size("sentence_ids") > 0, named).otherwise(F.array().cast("array<string>")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and the licence sentences found in it."""
    return scan(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses", "sentence_ids")

"""Find licence statements in texts by ordered signature rules.

Each rule is a regular expression over lower-cased words around a keyword of its
own, such as "license", "reserved" or "gplv3".  Only where that word stands is the
rule tried.  Some rules are made from forms of a statement and names of licences,
others are clauses of licence texts, notes of rights and bare identifiers.
Where detections overlap, one that lies within another of higher priority is
suppressed.  The plain names of some licences are base rules: their detections
are counted and never suppressed.

Only Spark SQL functions run here.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.common import documents, lower_ascii

#: What separates words, before and after A-Z are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose every place is reported, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, another word that must stand near the keyword, and the name as a pattern over words.
NAMES = [
    ("mit", "mit", "mit|expat"), ("apache-2.0", "apache", "apache(?: software)?(?: foundation)?"), ("apache-1.1", "apache", "apache software"),
    ("gpl", "general", "gnu general public|general public"), ("lgpl", "lesser", "gnu lesser general public|lesser general public"),
    ("agpl", "affero", "gnu affero general public|affero general public"), ("gpl", "gpl", "gnu gpl|gpl"), ("lgpl", "lgpl", "gnu lgpl|lgpl"), ("agpl", "agpl", "gnu agpl|agpl"),
    ("bsd-2-clause", "bsd", "simplified bsd|bsd 2 clause"), ("bsd-3-clause", "bsd", "new bsd|modified bsd|bsd 3 clause"), ("bsd", "bsd", "bsd"),
    ("mpl", "mozilla", "mozilla public"), ("mpl", "mpl", "mpl"), ("epl", "eclipse", "eclipse public"), ("eupl", "european", "european union public"),
    ("isc", "isc", "isc"), ("zlib", "zlib", "zlib"), ("artistic", "artistic", "artistic"), ("boost", "boost", "boost software|boost"), ("unlicense", "unlicense", "unlicense"),
    ("ofl", "font", "sil open font|open font"), ("cddl", "distribution", "common development and distribution"), ("odbl", "database", "open database"),
    ("cc0", "cc0", "cc0|creative commons zero"), ("cc-by-nc-nd", "nd", "(?:cc|creative commons) by nc nd"), ("cc-by-nc-sa", "sa", "(?:cc|creative commons) by nc sa"),
    ("cc-by-nc", "nc", "(?:cc|creative commons) by nc"), ("cc-by-nd", "nd", "(?:cc|creative commons) by nd"), ("cc-by-sa", "sa", "(?:cc|creative commons) by sa"),
    ("cc-by", "by", "(?:cc|creative commons) by|creative commons attribution"), ("psf", "python", "python software foundation|psf"),
]

VERSION = "(?: version| v)? ?v?[0-9]+(?: [0-9]+)?"

LICENSE, LICENSED = ("license", "licence"), ("licensed", "licenced")

#: Keywords and forms of a statement by falling priority, with how certain they make it.  ">" stands before the keyword.
FORMS = [
    (LICENSED, "(?:this (?:work|file|software|program) is )?>licen[sc]ed under(?: the)?(?: terms of)?(?: the)? (?:{name})(?: licen[sc]e)?{version}", 1.0),
    (LICENSE, "under(?: the)?(?: terms of)?(?: the)? (?:{name}) >licen[sc]e{version}", 1.0),
    (("spdx",), ">spdx license identifier (?:{name})(?: [0-9a-z]+)*", 1.0),
    (LICENSE, "(?:{name}) >licen[sc]e{version}", 0.9),
    (LICENSED, ">licen[sc]ed under(?: the)?(?: terms of)?(?: the)? (?:{name})(?: licen[sc]e)?", 0.9),
    (LICENSE, "(?:released|available|distributed|published|provided) under(?: the)?(?: terms of)?(?: the)? (?:{name}) >licen[sc]e", 0.9),
    (LICENSED, "(?:{name}) >licen[sc]ed", 0.9),
    (LICENSE, "(?:{name}) >licen[sc]e", 0.7),
    ((*LICENSE, "licenses", "licences"), ">licen[sc]es? (?:{name})", 0.5),
]

#: Clauses that stand in the texts of licences or in the notes that these ask for.
CLAUSES = {
    "mit": [
        "permission is >hereby granted free of charge to any person obtaining a copy", "the above copyright notice and this >permission notice shall be included in all copies",
        "the rights to use copy modify merge publish distribute >sublicense and or sell copies", "the software is provided as is without >warranty of any kind express or implied",
        "to permit persons to whom the software is >furnished to do so",
        "in no event shall the authors or copyright holders be liable for any claim damages or other >liability"],
    "boost": ["permission is >hereby granted free of charge to any person or organization obtaining", "machine executable object code generated by a source language >processor"],
    "isc": [
        "permission to use copy modify (?:and or|and) distribute this software for any >purpose with or without fee is hereby granted",
        "the author >disclaims all warranties with regard to this software"],
    "bsd": [
        ">redistribution and use in source and binary forms with or without modification", ">redistributions of source code must retain the above copyright notice",
        ">redistributions in binary form must reproduce the above copyright notice", "this software is >provided by .* as is and any express or implied warranties",
        "direct indirect incidental special >exemplary or consequential damages", "whether in contract strict liability or >tort including negligence or otherwise"],
    "bsd-3-clause": ["may be used to >endorse or promote products derived from this software", "neither the name of .* nor the names of its >contributors may be used"],
    "bsd-4-clause": ["all >advertising materials mentioning features or use of this software must display", "software developed by the university of california >berkeley"],
    "apache-2.0": [
        "you may not use this file except in >compliance with the license", "unless required by >applicable law or agreed to in writing software distributed under the license",
        "without warranties or conditions of any kind either >express or implied", "licensed to the apache software foundation asf under one or more >contributor license agreements",
        "perpetual worldwide non exclusive no charge royalty free >irrevocable", "carry >prominent notices stating that you changed the files"],
    "gpl": [
        "you can >redistribute it and or modify it under the terms of the gnu general", "you should have >received a copy of the gnu general public license",
        "everyone is permitted to copy and distribute >verbatim copies of this license document", "distributed in the >hope that it will be useful but without any warranty",
        "designed to take away your freedom to share and change it by contrast the gnu general public >license", "is a free >copyleft license for software and other kinds of works"],
    "lgpl": [
        "you can >redistribute it and or modify it under the terms of the gnu (?:lesser|library)", "you should have >received a copy of the gnu (?:lesser|library) general public license"],
    "agpl": ["you can >redistribute it and or modify it under the terms of the gnu affero", "you should have >received a copy of the gnu affero general public license"],
    "mpl": ["this source code form is >subject to the terms of the mozilla public license", "if a copy of the >mpl was not distributed with this file", "incompatible with secondary >licenses", "the contents of this file are >subject to the mozilla public license"],
    "epl": ["this program and the >accompanying materials are made available under the terms of the eclipse public"],
    "cddl": ["the contents of this file are >subject to the terms of the common development and distribution"],
    "zlib": [
        "in no event will the authors be held >liable for any damages arising from the use of this software", "the origin of this software must not be >misrepresented",
        "altered source versions must be >plainly marked as such", "this notice may not be removed or >altered from any source distribution"],
    "unlicense": ["this is free and >unencumbered software released into the public domain"],
    "wtfpl": ["do what the fuck you >want to"],
    "ofl": ["the font software may be >modified altered or added to", "with >reserved font name", "cannot be released under any other type of >license", "development of >collaborative font projects"],
    "artistic": [
        "you may make and give away >verbatim copies of the source form of the standard version", "the standard version of the package may be >redistributed",
        "you may distribute the programs of this package in object code or >executable form"],
    "psf": ["psf is making python available to >licensee on an as is basis", "psf hereby grants >licensee a nonexclusive royalty free world wide license"],
    "gnu": [
        "version [1-3](?: [01])? of the >license or at your option any later version", "either version [1-3](?: [01])? of the >license or", "free software foundation inc 51 >franklin", "free software foundation inc 59 >temple",
        "this program comes with absolutely no >warranty", "you should have received a copy of the gnu .* if not see (?:http|https) www gnu org >licenses"],
    "gfdl": ["with no >invariant sections", "no front cover texts and no >back cover texts", "modify this document under the terms of the gnu free documentation >license"],
    "openssl": ["software developed by the >openssl project", "includes >cryptographic software written by"],
    "x11": ["except as contained in this notice the name of .* shall not be used in >advertising or otherwise"],
    "hpnd": ["permission to use copy modify and distribute this software and its documentation for any purpose .* >hereby granted"],
    "json": ["the software shall be used for good not >evil"],
    "beerware": ["this >beerware license", "you can buy me a >beer in return"],
    "cc": ["this (?:work|article|image|book) is licensed under a creative >commons", "some content is available under creative >commons"],
    "cc-by-nd": ["if you >remix transform or build upon the material you may not distribute the modified material"],
    "cc-by-sa": ["if you >remix transform or build upon the material you must distribute your contributions under the same license"],
    "cc-by": ["provide a link to the >license and indicate if changes were made"],
    "odbl": ["made available under the open database >license", "rights in individual contents of the database are >licensed under the database contents"],
    "eula": ["reverse engineer >decompile or disassemble", "end user >license agreement", "by installing .* you agree to be bound by the terms of this >license"],
    "sspl": ["offering the program as a service .* server side public >license", "server side public >license"],
    "busl": ["make >non production use of the licensed work", "business source >license"],
    "elastic": ["you may not provide the software to third parties as a hosted or >managed service", "elastic >license"],
    "afl": ["academic free >license"], "osl": ["open software >license"], "vim": ["vim >license"], "curl": ["curl >license"], "qpl": ["q public >license"],
    "ms-pl": ["microsoft public >license"], "ms-rl": ["microsoft reciprocal >license"],
    "fsf-all-permissive": ["copying and distribution of this file with or without modification are >permitted in any medium without royalty"],
    "cc0": ["to the extent possible under law .* has >waived all copyright", "no rights >reserved", "has >dedicated the work to the public domain"],
    "public-domain": [
        "(?:released|placed|dedicated|put|is) (?:in|into|to) the public >domain", "this work is in the public >domain", "public >domain dedication", "public >domain mark"],
}

#: Notes that keep or give rights without naming a licence.
RIGHTS = {
    "all-rights-reserved": [
        "all rights? >reserved", "alle rechte >vorbehalten", "tous droits >réservés", "todos los derechos >reservados", "todos os direitos >reservados", "tutti i diritti >riservati", "alle rechten >voorbehouden",
        "may not be >reproduced", "no part of this (?:publication|book|work|document) may be >reproduced", ">unauthorized (?:copying|reproduction|distribution|use)", "nachdruck >verboten",
        "(?:reproduction|copying|distribution) (?:is )?(?:strictly )?>prohibited", ">proprietary and confidential", "confidential and >proprietary"],
    "some-rights-reserved": ["some rights >reserved", "einige rechte >vorbehalten", "certains droits >réservés", "algunos derechos >reservados"],
    "permission": [
        "reprinted with >permission", "reproduced with >permission", "used (?:with|by) >permission", "without (?:the )?(?:prior |express |written )+>permission",
        ">permission is granted to (?:copy|use|reproduce|distribute|anyone)"],
}

#: Identifiers that stand alone, with or without a version.
IDENTIFIERS = {
    "gpl": [">gplv1", ">gplv2", ">gplv3", ">gpl1", ">gpl2", ">gpl3", ">gpl (?:version )?v?[123](?: 0)?", "gnu >gpl"],
    "lgpl": [">lgplv2", ">lgplv3", ">lgpl2", ">lgpl3", ">lgpl (?:version )?v?[23](?: [01])?", "gnu >lgpl"],
    "agpl": [">agplv1", ">agplv3", ">agpl3", ">agpl (?:version )?v?[13](?: 0)?", "gnu >agpl"],
    "gfdl": [">gfdl", "gnu free >documentation license"],
    "apache-2.0": [">apachev2", ">asl2", ">apache 2 0", ">apache v2(?: 0)?"],
    "mpl": [">mplv1", ">mplv2", ">mpl2", ">mpl (?:version )?v?[12] [01]"],
    "epl": [">eplv1", ">eplv2", ">epl (?:version )?v?[12] 0"],
    "eupl": [">euplv1", ">eupl (?:version )?v?1 [012]", ">eupl"],
    "cddl": [">cddl", ">cddl (?:version )?v?1 [01]"],
    "bsd-0-clause": [">0bsd"],
    "bsd-2-clause": [">bsd2", ">bsd 2 clause", "2 clause >bsd", "simplified >bsd"],
    "bsd-3-clause": [">bsd3", ">bsd 3 clause", "3 clause >bsd", "(?:new|modified|revised) >bsd"],
    "bsd-4-clause": [">bsd4", ">bsd 4 clause", "4 clause >bsd", "original >bsd"],
    "boost": [">bsl 1 0"], "ofl": [">ofl 1 [01]", "sil >ofl"], "osl": [">osl [123] [01]"], "afl": [">afl [123] [012]"], "artistic": [">artistic [12] 0"],
    "wtfpl": [">wtfpl"], "unlicense": [">unlicense"], "odbl": [">odbl"], "sspl": [">sspl", ">ssplv1"], "busl": [">busl"], "cecill": [">cecill"],
    "cc0": [">cc0"],
    "cc-by": [">cc by(?: [1-4] [05])?", ">creative commons attribution(?: [1-4] [05])?"],
    "cc-by-sa": [">cc by sa(?: [1-4] [05])?", ">creative commons attribution share ?alike"],
    "cc-by-nd": [">cc by nd(?: [1-4] [05])?", ">creative commons attribution no ?deriv(?:ative)?s"],
    "cc-by-nc": [">cc by nc(?: [1-4] [05])?", ">creative commons attribution non ?commercial"],
    "cc-by-nc-sa": [">cc by nc sa(?: [1-4] [05])?", ">creative commons attribution non ?commercial share ?alike"],
    "cc-by-nc-nd": [">cc by nc nd(?: [1-4] [05])?", ">creative commons attribution non ?commercial no ?deriv(?:ative)?s"],
}

#: Signatures, their lowest priority, which grows with their length, and their certainty.
SIGNATURES = [(CLAUSES, 300, 0.9), (RIGHTS, 200, 0.6), (IDENTIFIERS, 0, 0.8)]

DETECTION = "label string, priority int, certainty double, base boolean"


def signature_rules() -> dict[str, list[dict]]:
    """All rules by keyword: the base phrases, each form of each name, and the signatures."""
    rules: dict[str, list[dict]] = {}

    def add(keywords, label, priority, certainty, pattern, near="", base=False):
        for keyword in keywords:
            rules.setdefault(keyword, []).append({"label": label, "priority": priority, "certainty": certainty, "base": base, "near": near, "pattern": f" {pattern} "})

    for phrase, label in BASE_PHRASES.items():
        add(["license"], label, 0, 0.7, phrase.replace("license", ">license"), phrase.split()[0], True)
    for place, (keywords, form, certainty) in enumerate(FORMS):
        for label, near, name in NAMES:
            add(keywords, label, 100 + len(FORMS) - place, certainty, form.format(name=name, version=VERSION), near)
    for signatures, priority, certainty in SIGNATURES:
        for label, patterns in signatures.items():
            for pattern in patterns:
                # a longer name such as "cc by sa" suppresses the shorter one within it
                add([re.search(r">(\w+)", pattern)[1]], label, priority + pattern.count(" "), certainty, pattern)
    return rules


def _detections(words: Column, around: int) -> Column:
    """What the rules find: label, priority, certainty, base, and the first and last word."""
    rules = signature_rules()
    keywords = list(rules)
    rules = F.from_json(F.lit(json.dumps(rules)), f"map<string,array<struct<{DETECTION.replace(' ', ':').replace(',:', ',')},near:string,pattern:string>>>")
    anchors = F.filter(F.transform(words, lambda word, i: F.when(word.isin(keywords), i)), lambda i: i.isNotNull())

    def context(at: Column) -> Column:
        start = F.greatest(at - around, F.lit(0))
        before, after = F.slice(words, start + 1, at - start), F.slice(words, at + 1, F.lit(around + 1))
        return F.struct(at.alias("at"), F.get(words, at).alias("keyword"), F.concat(F.lit(" "), F.array_join(F.transform(before, lambda word: F.concat(word, F.lit(" "))), ""), F.lit(">"), F.array_join(after, " "), F.lit(" ")).alias("text"))

    def found(place: Column) -> Column:
        fits = lambda rule: F.contains(place["text"], rule["near"]) & F.regexp_like(place["text"], rule["pattern"])

        def detection(rule: Column) -> Column:
            match = F.regexp_substr(place["text"], rule["pattern"])
            spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
            return F.struct(*[rule[x.split()[0]].alias(x.split()[0]) for x in DETECTION.split(", ")],
                            (place["at"] - spaces(F.substring_index(match, ">", 1)) + 1).alias("first"), (place["at"] + spaces(F.substring_index(match, ">", -1)) - 1).alias("last"))

        return F.transform(F.filter(F.try_element_at(rules, place["keyword"]), fits), detection)

    return F.transform(F.transform(anchors, context), found)


def _standing(found: Column, around: int) -> Column:
    """The detections that no other suppresses, from those of each keyword in order.

    One that contains another has its keyword at most ``2 * around`` words away,
    so only so many keywords on each side are looked at, however long the text.
    """
    reach = 2 * around
    covers = lambda x, y: (y["first"] <= x["first"]) & (y["last"] >= x["last"]) & (y["priority"] > x["priority"])

    def stands(here: Column, i: Column) -> Column:
        near = F.flatten(F.slice(found, F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)))
        return F.filter(here, lambda x: x["base"] | ~F.exists(near, lambda y: covers(x, y)))

    return F.flatten(F.transform(found, stands))


def scan_licenses(docs: DataFrame, around: int = 24) -> DataFrame:
    """doc_id, text -> doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    A rule sees up to ``around`` words on both sides of its keyword.
    ``labels`` has the base labels and those of the detections that no other
    suppresses; ``score`` is the certainty of the surest one, 0 without any.

    Every row gives one row, repeated ones too; a null or empty text has no
    words and no labels; a null doc_id stays null.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")
    some = F.arrays_overlap(words, F.array(*map(F.lit, signature_rules())))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.size(words).cast("long").alias("n_words"), F.when(some, words).alias("words"))
    scanned = split.select("doc_id", "n_words", F.coalesce(_detections(F.col("words"), around), F.array().cast(f"array<array<struct<{DETECTION.replace(' ', ':').replace(',:', ',')},first:int,last:int>>>")).alias("found"))
    base = F.filter(F.flatten("found"), lambda x: x["base"])
    scanned = scanned.select("doc_id", "n_words", base.alias("base"), _standing(F.col("found"), around).alias("standing"))
    labels = lambda name: F.array_join(F.array_sort(F.array_distinct(F.col(name)["label"])), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["first"]).cast("long").alias("first_word"), F.array_max(F.col("base")["first"]).cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("standing").alias("labels"), F.coalesce(F.array_max(F.col("standing")["certainty"]), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(documents(spark, folder))

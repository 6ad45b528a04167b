r"""Finding software and content licenses in texts with ordered signature rules.

A few hundred regular expressions, each behind a keyword that must occur in the
text first.  Every match is an interval of characters with a priority.  An
interval inside another is suppressed, and of equal intervals the one of higher
priority stays: "GNU Lesser General Public License" is not also a GPL.

Everything is a SQL expression on the row itself: no shuffle and no Python.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.llm.arrays import named, running_sums

#: Characters of a word (letters A-Z in either case, digits, everything beyond ASCII), and the others.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Phrases counted at every place, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label: names, as regular expressions in lower case where a space stands for white space or commas.
LICENSES = r"""
mit: mit license; the mit; expat license
mit-0: mit no attribution; mit-0
apache-2.0: apache license,? version 2(?:\.0)?; apache software license 2(?:\.0)?; apache-2\.0
apache-1.1: apache software license,? version 1\.1; apache-1\.1
apache-1.0: apache software license,? version 1\.0; apache-1\.0
gpl-3.0: gnu general public license,? version 3; gnu gpl ?v?3; gplv3; gpl-3\.0(?:-only|-or-later)?
gpl-2.0: gnu general public license,? version 2; gnu gpl ?v?2; gplv2; gpl-2\.0(?:-only|-or-later)?
gpl-1.0: gnu general public license,? version 1; gpl-1\.0(?:-only|-or-later)?
gpl: gnu general public license; gnu gpl
lgpl-3.0: gnu lesser general public license,? version 3; lgplv3; lgpl-3\.0(?:-only|-or-later)?
lgpl-2.1: gnu lesser general public license,? version 2\.1; lgplv2\.1; lgpl-2\.1(?:-only|-or-later)?
lgpl-2.0: gnu library general public license,? version 2; lgpl-2\.0(?:-only|-or-later)?
lgpl: gnu lesser general public license; gnu library general public license; gnu lgpl
agpl-3.0: gnu affero general public license,? version 3; agplv3; agpl-3\.0(?:-only|-or-later)?
agpl: gnu affero general public license; gnu agpl
gfdl: gnu free documentation license
bsd-2-clause: bsd 2-clause license; simplified bsd license; freebsd license; bsd-2-clause
bsd-3-clause: bsd 3-clause license; new bsd license; modified bsd license; bsd-3-clause
bsd-4-clause: bsd 4-clause license; original bsd license; bsd-4-clause
0bsd: zero-clause bsd; bsd zero clause license; 0bsd
bsd: bsd license; bsd-style license
isc: isc license; internet systems consortium license
mpl-2.0: mozilla public license,? version 2\.0; mozilla public license 2\.0; mpl-2\.0
mpl-1.1: mozilla public license,? version 1\.1; mozilla public license 1\.1; mpl-1\.1
mpl: mozilla public license
epl-2.0: eclipse public license,? version 2\.0; eclipse public license ?-? ?v? ?2\.0; epl-2\.0
epl-1.0: eclipse public license,? version 1\.0; eclipse public license ?-? ?v? ?1\.0; epl-1\.0
epl: eclipse public license
eupl-1.2: european union public license,? version 1\.2; european union public licence v\. ?1\.2; eupl-1\.2
cddl-1.0: common development and distribution license,? version 1\.0; cddl-1\.0
cddl: common development and distribution license
cpl-1.0: common public license,? version 1\.0; cpl-1\.0
cc0-1.0: cc0 1\.0; creative commons zero; cc0 public domain dedication; cc0-1\.0
cc-by-4.0: cc by 4\.0; creative commons attribution 4\.0; cc-by-4\.0
cc-by-3.0: cc by 3\.0; creative commons attribution 3\.0; cc-by-3\.0
cc-by-sa-4.0: cc by-sa 4\.0; creative commons attribution-?sharealike 4\.0; cc-by-sa-4\.0
cc-by-sa-3.0: cc by-sa 3\.0; creative commons attribution-?sharealike 3\.0; cc-by-sa-3\.0
cc-by-nc-4.0: cc by-nc 4\.0; creative commons attribution-?noncommercial 4\.0; cc-by-nc-4\.0
cc-by-nc-3.0: cc by-nc 3\.0; creative commons attribution-?noncommercial 3\.0; cc-by-nc-3\.0
cc-by-nd-4.0: cc by-nd 4\.0; creative commons attribution-?noderivatives 4\.0; cc-by-nd-4\.0
cc-by-nc-sa-4.0: cc by-nc-sa 4\.0; creative commons attribution-?noncommercial-?sharealike 4\.0; cc-by-nc-sa-4\.0
cc-by-nc-nd-4.0: cc by-nc-nd 4\.0; creative commons attribution-?noncommercial-?noderivatives 4\.0; cc-by-nc-nd-4\.0
creative-commons: creative commons license; creative commons attribution
unlicense: the unlicense; unlicense\.org
public-domain: released into the public domain; dedicated to the public domain; public domain dedication
wtfpl: wtfpl
zlib: zlib license; zlib/libpng license
boost-1.0: boost software license,? version 1\.0; boost software license; bsl-1\.0
busl-1.1: business source license 1\.1; business source license; busl-1\.1
artistic-2.0: artistic license,? version 2\.0; artistic license 2\.0; artistic-2\.0
artistic-1.0: artistic license,? version 1\.0; artistic-1\.0
artistic: the artistic license
python-2.0: python software foundation license; psf license; python-2\.0
php-3.01: php license,? version 3\.01; php-3\.01
ruby: ruby license
postgresql: postgresql license
openssl: openssl license
ofl-1.1: sil open font license,? version 1\.1; sil open font license; ofl-1\.1
odbl-1.0: open database license; odbl-1\.0
odc-by-1.0: open data commons attribution license; odc-by-1\.0
ms-pl: microsoft public license; ms-pl
ms-rl: microsoft reciprocal license; ms-rl
afl-3.0: academic free license,? version 3\.0; afl-3\.0
osl-3.0: open software license,? version 3\.0; osl-3\.0
sspl-1.0: server side public license; sspl-1\.0
elastic-2.0: elastic license 2\.0; elastic-2\.0
ncsa: university of illinois/ncsa open source license; ncsa license
upl-1.0: universal permissive license; upl-1\.0
vim: vim license
w3c: w3c software notice and license; w3c license
x11: x11 license
openrail: openrail(?:-m|\+\+)?
all-rights-reserved: all rights reserved
"""

#: How a name may stand in a text: priority, confidence and what goes before it.
TAG = (3, 1.0, r"spdx-license-identifier:\s*")
GRANT = (2, 0.9, "(?:licensed|released|distributed|available|published|provided) (?:under|subject to) (?:the )?(?:terms of )?(?:the )?")
MENTION = (1, 0.6, "")
#: Words too common in license names to be a rule's keyword.
COMMON = {"license", "licence", "public", "general", "version", "software", "open", "the", "attribution"}
#: Names that also mean a program: a bare mention counts only in texts with one of the words in CONTEXT.
AMBIGUOUS = {r"python-2\.0", r"php-3\.01", r"elastic-2\.0"}
#: Names that mostly mean something else, such as an institute: they count in tags and grants alone.
NOT_BARE = {"the mit"}
CONTEXT = ("licen", "spdx", "copyright", "copyleft", "public domain", "creative commons", "all rights reserved")


#: Passages by which a license's own text is known, without its name.
PASSAGES = r"""
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
boost-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy
isc: permission to use copy modify and/?\s?(?:or )?distribute this software for any purpose with or without fee
bsd: redistribution and use in source and binary forms with or without modification are permitted
unlicense: this is free and unencumbered software released into the public domain
zlib: this software is provided .?as-is.? without any express or implied warranty
"""
PASSAGE = (2, 0.9)


class Signature(NamedTuple):
    """A rule: it is tried only on texts that contain ``keyword``; every match has the pattern ``name`` in it."""

    keyword: str
    pattern: str
    priority: int
    label: str
    confidence: float
    name: str


def signatures(table: str = LICENSES, passages: str = PASSAGES) -> list[Signature]:
    """A rule for each name of each license in each setting, and one for each passage; only one-word names stand in tags."""
    found = []
    for line in passages.strip().splitlines():
        label, words = line.split(": ", 1)
        name = words.replace(" ", r"[\s,]+")
        found.append(Signature(max(re.findall("[a-z]+", words), key=len), rf"(?i)(?<!{WORD}){name}(?!{WORD})", *PASSAGE[:1], label, PASSAGE[1], name))
    for line in table.strip().splitlines():
        label, names = line.split(": ", 1)
        for name in names.split("; "):
            sure = re.findall(r"[a-z0-9]{2,}", re.sub(r"\(\?:.*?\)\?|.\?|\\.", " ", name))
            keyword = max([w for w in sure if w not in COMMON] or sure, key=len)
            settings = (GRANT, MENTION) if " " in name else (TAG, GRANT, MENTION)
            for priority, confidence, before in settings[:-1] if name in NOT_BARE else settings:
                pattern = (before + name).replace(" ", r"[\s,]+")
                for needed in CONTEXT if name in AMBIGUOUS and not before else (keyword,):
                    found.append(Signature(needed, rf"(?i)(?<!{WORD}){pattern}(?!{WORD})", priority, label, confidence, name.replace(" ", r"[\s,]+")))
    return found


def any_name(rules: Sequence[Signature]) -> str:
    """A pattern that is found in every text on which some rule matches: the rules' names, by their first characters."""
    names: dict[str, list[str]] = {}
    for name in sorted({r.name for r in rules}):
        names.setdefault(name[0], []).append(name[1:])
    return rf"(?i)(?<!{WORD})(?:{'|'.join(f'{c}(?:{"|".join(rest)})' for c, rest in names.items())})"


def _phrase(words: str) -> str:
    return words.replace(" ", f"{GAP}+")


def phrase_places(text: Column, words: Sequence[str] = tuple(PHRASES)) -> dict[str, Column]:
    """n_words, n_base (places of any phrase), first_word and last_word (their smallest and largest start)."""
    any_phrase = rf"(?<!{WORD})(?:{'|'.join(map(_phrase, words))})(?!{WORD})"
    gate = F.lower(text).contains("license")
    n_base = F.when(gate, F.regexp_count(text, F.lit(f"(?i){any_phrase}"))).otherwise(0)

    def words_before(pattern: str) -> Column:
        before = F.regexp_extract(text, pattern, 1)
        return F.when(gate & (n_base > 0), F.regexp_count(before, F.lit(f"{WORD}+"))).cast("long")

    return {
        "n_words": F.regexp_count(text, F.lit(f"{WORD}+")).cast("long"),
        "n_base": n_base.cast("long"),
        "first_word": words_before(rf"(?is)^(.*?){any_phrase}"),
        "last_word": words_before(rf"(?is)^(.*){any_phrase}"),
    }


def detections(text: Column, rules: Sequence[Signature]) -> Column:
    """Every match of every rule, sorted: array of struct(start, beyond, rank, label, confidence).

    ``beyond`` is minus the end and ``rank`` minus the priority, so that an
    interval sorts before those inside it and before equal ones of less priority.
    """
    table = F.from_json(
        F.lit(json.dumps([r._asdict() for r in rules])),
        "array<struct<keyword:string,pattern:string,priority:int,label:string,confidence:double>>",
    )
    lowered = F.lower(text)

    def matches(rule: Column) -> Column:
        # Cut before each match: a piece that begins with one starts where those before it end.
        def placed(pieces: Column) -> Column:
            ends = running_sums(F.transform(pieces, lambda piece: F.length(piece).cast("long")))
            return named(ends, lambda e: F.transform(pieces, lambda piece, i: F.struct(
                (F.get(e, i) - F.length(piece)).cast("int").alias("start"),
                F.length(F.regexp_substr(piece, F.concat(F.lit("^"), rule["pattern"]))).alias("length"),
            )))

        spans = named(F.split(text, F.concat(F.lit("(?="), rule["pattern"], F.lit(")")), -1), placed)
        return F.transform(F.filter(spans, lambda s: s["length"] > 0), lambda s: F.struct(
            s["start"].alias("start"), (-s["start"] - s["length"]).alias("beyond"), (-rule["priority"]).alias("rank"),
            rule["label"].alias("label"), rule["confidence"].alias("confidence"),
        ))

    tried = F.filter(table, lambda r: F.contains(lowered, r["keyword"]))
    return F.array_sort(F.flatten(F.transform(tried, matches)))


def unsuppressed(found: Column) -> Column:
    """struct(reach, labels, confidence) of the detections that lie in no other one."""
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence"))

    def take(state: Column, d: Column) -> Column:
        inside = -d["beyond"] <= state["reach"]
        return F.struct(
            F.greatest(state["reach"], -d["beyond"]).alias("reach"),
            F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(d["label"]))).alias("labels"),
            F.when(inside, state["confidence"]).otherwise(F.greatest(state["confidence"], d["confidence"])).alias("confidence"),
        )

    return F.aggregate(found, start, take)


def scan_licenses(documents: DataFrame, rules: Sequence[Signature] | None = None) -> DataFrame:
    """``documents`` with n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``labels`` are the rules' labels and the phrases' own, distinct and sorted;
    ``score`` is the confidence of the surest detection, 0 without any.  A null
    text counts as empty: no words, no labels.  Columns of these names are replaced.
    """
    text = F.coalesce(documents["text"], F.lit(""))
    rules = signatures() if rules is None else rules
    places = phrase_places(text)
    base = F.filter(
        F.array(*[F.when(text.rlike(rf"(?i)(?<!{WORD}){_phrase(p)}(?!{WORD})"), label) for p, label in PHRASES.items()]),
        lambda label: label.isNotNull(),
    )
    nothing = F.array().cast("array<string>")
    counted = documents.withColumns(places | {
        "__base": F.when(F.lower(text).contains("license"), base).otherwise(nothing),
        "__found": F.when(text.rlike(any_name(rules)), unsuppressed(detections(text, rules))),
    })
    labels = F.array_sort(F.array_distinct(F.concat("__base", F.coalesce(F.col("__found.labels"), nothing))))
    return counted.withColumns({
        "base_labels": F.array_join(F.array_sort("__base"), ","),
        "labels": F.array_join(labels, ","),
        "score": F.greatest(F.coalesce(F.col("__found.confidence"), F.lit(0.0)), F.when(F.size("__base") > 0, MENTION[1]).otherwise(0.0)),
    }).drop("__base", "__found")

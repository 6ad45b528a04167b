"""Personal data in texts: fixed patterns, and proposals that boosted trees accept or refuse.

Mail addresses, IP addresses, card numbers and phone numbers with a country code follow
fixed patterns.  Broader patterns propose further spans, which may overlap: spelled-out
mail addresses, other digit groups and long codes.  Trees judge each proposal by its
format and the characters around it.  All of it is SQL expressions over the text column,
so a text never leaves its row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost.llm.arrays import appended, named, running_sums
from reliefcost.session import materialize

_MAIL = "A-Za-z0-9._%+-"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


class Kind(NamedTuple):
    """Spans of one kind: the matches of ``pattern`` that pass ``test``, in texts that hold ``needs``."""

    name: str
    needs: str
    pattern: str
    test: Callable[[Column], Column] | None = None


# Repeats are possessive (``++``) and start where a run of characters does: so a long text
# neither exhausts the matcher's stack nor has its runs read again from every character.
BASE = (
    Kind("email", "@", rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", ".", r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m))),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
)
_AT, _DOT = (rf" ?(?:\({w}\)|\[{w}\]|\b{w}\b) ?" for w in ("at", "dot"))
PROPOSED = (
    Kind("mailbox", "dot", rf"(?<![\w.])[\w.]{{1,40}}+{_AT}[\w-]{{1,40}}+(?:{_DOT}[\w-]{{2,40}}+)++"),
    Kind("number", "", r"(?=[(0-9])(?<![\w.,-])\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+(?!\w)"),
    Kind("code", "", r"(?<![\w/.-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12,}+(?![\w/])"),
)
KINDS = (*BASE, *PROPOSED)

#: Characters before a proposal that the trees look at.
CONTEXT = 40
#: Words shortly before a value that speak for personal data, by what they name, and against it.
WORDS = {
    "contact": "phone|call|tel|mobile|cell|fax|text|reach|contact|whatsapp|ring|mail|write",
    "secret": "token|secret|password|passwd|pwd|key|bearer|auth|credentials?|private|login",
    "identity": "ssn|social security|passport|tax id|insurance|iban|account|licen[cs]e|born|birth|patient|member",
    "public": "isbn|issn|doi|order|invoice|version|commit|build|page|figure|total|price|serial|part|model|item|ticket|checksum|md5|years?|between|from|population",
}

#: Sentences made up for training: 1 if the value in braces is personal, else 0.  In a value
#: 9 stands for any digit, X for a capital, x for a small letter and h for a hexadecimal digit.
SENTENCES = """
1 Call me on {(999) 999-9999} after six.
1 My phone number is {999-999-9999}, ask for the manager.
1 Tel: {099 9999 9999}
1 You can reach her mobile at {9999 999 999} all day.
1 Fax {099/9999999} or ring the front desk.
1 Text {999.999.9999} to confirm the appointment.
1 Contact: {(099) 999 99 99}, second floor.
1 whatsapp {99999 999999} for a quick answer
1 Her SSN is {999-99-9999} and she signed below.
1 social security number {999 99 9999}
1 Passport {999999999} was issued in spring.
1 The patient, born {99/99/1999}, was seen today.
1 Date of birth: {1999-09-99}
1 Insurance no. {9999999999} of the member
1 Please pay into account {99999999} at our bank.
1 Account number {9999 9999 99} is in my name.
1 tax id {99-9999999}
1 IBAN {XX99999999999999999999} for the rent
1 Send it to IBAN {XX99XXXX99999999999999} today.
1 Driver license {X999999999999} expires soon.
1 Member card {XX-9999-999999} belongs to her.
1 api_key = "{hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh}"
1 the secret: {hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh}
1 password={xxxxX99xxX9xx9x}
1 Authorization: Bearer {xX9xxX99xXxx9XxxX9xxXX9xx99xXx}
1 login with the private key {X9X9XXX99X9XXXX9X9XX}
1 my credentials are {xxxx_xxxx_99xX99xXxx99XxxXxx9}
1 export AUTH_TOKEN='{xxx_9X9xXxx99xxXXxx9xXx9xX9xx}'
1 Write to {xxxx.xxxxxx at xxxxxxxx dot com} for details.
1 mail: {xxxxxx (at) xxxxxxx (dot) org}
1 You may contact {xxxx99 [at] xxxxx [dot] net} about the room.
1 reach me: {x.xxxxxx at xxxx dot xxxxxxx dot edu}
1 {xxxxxxx at xxxxxx dot com} is where I read my letters
0 The book, ISBN {999-9-99-999999-9}, is out of print.
0 ISBN {9999999999} (paperback)
0 Order {999-9999999-9999999} has been sent.
0 Invoice {2099-999999} covers both months.
0 The population grew from {9 999 999} in that decade.
0 It was open between {1999-2009} and again later.
0 Published on {2009-09-99} in the evening paper.
0 The fair of {09/09/2009} drew large crowds.
0 A total of {99 999 999} votes were counted.
0 See page {999-9999} of the appendix.
0 Serial {99999999} of the pump
0 Model {999-999-9999} fits most pipes.
0 The ratio is {9999999999} to one.
0 Digits of the constant: {999999999999999999999999}
0 Pick any number such as {9999999} and double it.
0 we measured {999 999 999} of them under glass
0 Fixed in commit {hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh} last week.
0 md5 checksum {hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh}
0 The part XK-{9999-99999999} is sold out.
0 build {xxxxxx-99-9-xxxxxx} passed
0 version {xxxxx-2099-09-99} of the tool
0 Use the {xxxxxxxxxx-9xx} adapter for this.
0 The file {xxxxxx_xxxxxxx_99} holds the pictures.
0 It is a {99-xxxxx-xxxxxxxx} tower in the old town.
0 item {XXX-99999-XXXX} is in the catalogue
0 An hour-long {xxxx-xxxx-xxxx-9} session
0 They met {xx at xxx dot xxxxxx} on the map
0 The line starts {xxxxx at xxx dot xxxx xx} and ends there.
0 look {xxxx at xxx dot xxx} in this picture
""".strip()
#: Texts made of each sentence, and the share of accepted proposals that must be right on sentences held out.
COPIES, PRECISION = 24, 0.9


def matches(text: Column, kind: Kind, context: int = 0) -> Column:
    """The kind's spans in ``text``: array of (start, end, match, before), code points from 0, end exclusive.

    ``before`` has up to ``context`` characters before the span, back to the end of the last match.
    """
    nothing = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string>>")

    def placed(found: Column) -> Column:
        # What stands between the matches, and their lengths, give the places.
        def with_ends(parts: Column) -> Column:
            lengths = F.transform(found, lambda m, i: (F.length(F.get(parts, i)) + F.length(m)).cast("long"))
            return named(running_sums(lengths), lambda ends: F.transform(found, lambda m, i: span(m, i, parts, ends)))

        return named(F.split(text, kind.pattern, -1), with_ends)

    def span(match: Column, i: Column, parts: Column, ends: Column) -> Column:
        end = F.get(ends, i)
        before = F.right(F.get(parts, i), F.lit(context)) if context else F.lit("")
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"), before.alias("before"))

    spans = named(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, nothing).otherwise(placed(found)))
    if kind.test:
        spans = F.filter(spans, lambda s: kind.test(s["match"]))
    return F.when(F.contains(text, F.lit(kind.needs)), spans).otherwise(nothing) if kind.needs else spans


def features(span: Column, kind: str) -> dict[str, Column]:
    """What the trees know of a proposal."""
    match, before = span["match"], F.lower(span["before"])

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(match, others, ""))

    date = r"^(?:[12][0-9]{3}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4})$"
    return {
        "kind": F.lit([k.name for k in PROPOSED].index(kind)),
        "length": F.length(match),
        "digits": count("[^0-9]"),
        "capitals": count("[^A-Z]"),
        "separators": count("[A-Za-z0-9]"),
        "switches": F.size(F.split(match, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")),
        "ending": F.when(match.rlike(r"\b(?:com|org|net|edu|info|[a-z]{2})$"), 1).otherwise(0),
        "assigned": before.rlike("[=:][ \"']*$").cast("int"),
        "date": match.rlike(date).cast("int"),
        # Underscores join words in the names of settings.
        **{name: before.rlike(rf"(?:\b|_)(?:{words})(?:\b|_)[^.!?\n]{{0,20}}$").cast("int") for name, words in WORDS.items()},
    }


Tree = tuple  # (value,) of a leaf, or (feature, threshold, tree up to it, tree above it)


def _value(tree: Tree, known: Callable[[str], Column]) -> Column:
    if len(tree) == 1:
        return F.lit(tree[0])
    name, threshold, low, high = tree
    return F.when(known(name) <= threshold, _value(low, known)).otherwise(_value(high, known))


class SpanModel(NamedTuple):
    """Boosted trees, and the score from which proposals of each kind are accepted."""

    trees: list[Tree]
    thresholds: dict[str, float]

    def score(self, known: Callable[[str], Column]) -> Column:
        """The probability that a proposal with these features is personal data."""
        return 1 / (1 + F.exp(-2 * sum((_value(t, known) for t in self.trees), F.lit(0.0))))


def _parsed(lines: Iterator[str], names: list[str], weight: float) -> Tree:
    """A tree from the lines of its description, depth first."""
    for line in lines:
        if leaf := re.search(r"Predict: (\S+)", line):
            return (float(leaf[1]) * weight,)
        if test := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
            return names[int(test[1])], float(test[2]), _parsed(lines, names, weight), _parsed(lines, names, weight)
    raise ValueError("the tree's description ends early")


def labelled_proposals(spark: SparkSession, sentences: str = SENTENCES, copies: int = COPIES) -> DataFrame:
    """Proposals in sentences with labelled values: line, personal (0 or 1), kind and features."""
    lines = [re.fullmatch(r"([01]) (.*)\{(.*)\}(.*)", line).groups() for line in sentences.splitlines()]
    rows = [F.struct(F.lit(i).alias("line"), F.lit(int(y)).alias("personal"), F.lit(b).alias("b"), F.lit(v).alias("v"), F.lit(a).alias("a")) for i, (y, b, v, a) in enumerate(lines)]
    filled = spark.range(1).select(F.inline(F.array(*rows))).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))

    def drawn(char: Column, place: Column) -> Column:
        found = char
        for stands, of in {"9": "0123456789", "X": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "x": "abcdefghijklmnopqrstuvwxyz", "h": "0123456789abcdef"}.items():
            pick = F.pmod(F.xxhash64("line", "copy", place), F.lit(len(of))).cast("int") + 1
            found = F.when(char == stands, F.substring(F.lit(of), pick, F.lit(1))).otherwise(found)
        return found

    text = F.concat("b", F.array_join(F.transform(F.split("v", ""), drawn), ""), "a")
    texts = filled.select("line", "personal", text.alias("text"), F.length("b").alias("first"), (F.length("b") + F.length("v")).alias("last"))
    found = None
    for kind in PROPOSED:
        spans = texts.select("line", "personal", "first", "last", F.explode(matches(F.col("text"), kind, CONTEXT)).alias("span"))
        inside = spans.where((F.col("span.start") < F.col("last")) & (F.col("span.end") > F.col("first")))
        part = inside.select("line", "personal", F.lit(kind.name).alias("name"), *[c.cast("double").alias(n) for n, c in features(F.col("span"), kind.name).items()])
        found = part if found is None else found.unionByName(part)
    return found


def fit_spans(labelled: DataFrame, trees: int = 12, depth: int = 3, precision: float = PRECISION) -> SpanModel:
    """Boosted trees from labelled proposals, a small table kept by hand.

    Every fourth line is held out.  A kind's threshold is the lowest, 0.5 at least, from which
    held-out proposals are right as often as ``precision``; if there is none, it is 1.
    """
    names = [c for c in labelled.columns if c not in ("line", "personal", "name")]
    rows = materialize(labelled.coalesce(1), "personal-data")
    held = F.col("line") % 4 == 3
    boosted = GBTClassifier(featuresCol="known", labelCol="personal", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1)
    fitted = boosted.fit(VectorAssembler(inputCols=names, outputCol="known").transform(rows.where(~held)))
    model = SpanModel(
        [_parsed(iter(t.toDebugString.splitlines()), names, w) for t, w in zip(fitted.trees, fitted.treeWeights, strict=True)], {}
    )
    scored = rows.where(held).select("name", model.score(F.col).alias("score"), "personal").orderBy(F.desc("score")).collect()
    for kind in PROPOSED:
        right, model.thresholds[kind.name] = 0, 1.0
        own = [(r["score"], r["personal"]) for r in scored if r["name"] == kind.name]
        for n, (score, personal) in enumerate(own, start=1):
            right += personal
            below = own[n][0] if n < len(own) else 0.0
            if score >= 0.5 and below < score and right >= precision * n:
                model.thresholds[kind.name] = max(0.5, (score + below) / 2)
    return model


_SPAN = "struct<start:bigint,end:bigint,kind:string,score:double>"


def _accepted(spans: Column) -> Column:
    """Proposals that stay, from base spans (score 2) and proposals in order of their start.

    One that overlaps a base span goes; of two that overlap, the likelier stays.
    """
    none = F.array()
    start = F.struct(
        none.cast(f"array<array<{_SPAN}>>").alias("blocks"), none.cast(f"array<{_SPAN}>").alias("open"),
        none.cast(f"array<{_SPAN}>").alias("last"), F.lit(0).cast("long").alias("covered"),
    )  # last: the latest proposal, if it may still stay; covered: the end of the base spans so far

    def step(done: Column, span: Column) -> Column:
        last, base = F.get(done["last"], F.lit(0)), span["score"] > 1
        overlaps = F.coalesce(last["end"] > span["start"], F.lit(False))
        hidden = ~base & (span["start"] < done["covered"])
        settled = ~base & ~hidden & ~overlaps & last.isNotNull()
        blocks, open_ = appended(done["blocks"], done["open"], last)
        replaced = ~overlaps | (span["score"] > last["score"])
        after_base = F.when(overlaps, F.array().cast(f"array<{_SPAN}>")).otherwise(done["last"])
        return F.struct(
            F.when(settled, blocks).otherwise(done["blocks"]).alias("blocks"),
            F.when(settled, open_).otherwise(done["open"]).alias("open"),
            F.when(base, after_base).when(~hidden & replaced, F.array(span)).otherwise(done["last"]).alias("last"),
            F.when(base, F.greatest(done["covered"], span["end"])).otherwise(done["covered"]).alias("covered"),
        )

    return F.aggregate(spans, start, step, lambda d: F.concat(F.flatten(F.array_append(d["blocks"], d["open"])), d["last"]))


def with_personal_data(documents: DataFrame, model: SpanModel, text: str = "text", name: str = "personal_data") -> DataFrame:
    """``documents`` with their spans of personal data: array of (start, end, kind, score), by kind, then start.

    Starts and ends count code points from 0, the end exclusive.  Spans of the fixed patterns
    have score 2, may overlap each other, and all stay.  A null or empty text has no spans.
    Rows are treated alone; a column of this name is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def spans(kind: Kind) -> Column:
        if kind in BASE:
            return F.transform(matches(whole, kind), lambda s: _span(s, kind, F.lit(2.0)))

        def judged(s: Column) -> Column:
            known = F.struct(*[c.alias(n) for n, c in features(s, kind.name).items()])
            return _span(s, kind, named(known, lambda f: model.score(lambda n: f[n])))

        scored = F.transform(matches(whole, kind, CONTEXT), judged)
        return F.filter(scored, lambda s: s["score"] >= model.thresholds[kind.name])

    def _span(s: Column, kind: Kind, score: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))

    def settled(found: Column) -> Column:
        base, proposed = found["base"], found["proposed"]
        kept = named(_accepted(F.array_sort(F.concat(base, proposed))), lambda a: F.concat(*[of_kind(a, k.name) for k in PROPOSED]))
        return F.when(F.size(proposed) > 0, F.concat(base, kept)).otherwise(base)

    found = F.struct(F.concat(*[spans(k) for k in BASE]).alias("base"), F.concat(*[spans(k) for k in PROPOSED]).alias("proposed"))
    return documents.withColumn(name, named(found, settled))


def of_kind(spans: Column, kind: str) -> Column:
    """Those of the spans that are of one kind."""
    return F.filter(spans, lambda s: s["kind"] == kind)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first names them all."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        parts = F.when(new, F.concat(done["parts"], F.array(between, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))))
        return F.struct(parts.otherwise(done["parts"]).alias("parts"), F.greatest(done["at"], span["end"]).alias("at"))

    def finish(done: Column) -> Column:
        rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(done["parts"], ""), rest)

    return F.aggregate(F.array_sort(spans), start, step, finish)

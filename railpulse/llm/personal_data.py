"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Exact rules find most of it, and their matches always count.  Weak supervision
adds what they miss: spelt-out addresses, national phone layouts, numbers after a
cue word, and values that a longer match has swallowed.  Four labelers vote on
every candidate (its digits, a list of known values, the words before it and its
layout), expectation maximisation estimates how reliable each is, and the
resulting probabilities train a classifier on the candidates' look.  Only Spark's
own functions run.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.session import checkpoint_root

KINDS = ["email", "ip", "card", "phone"]

# Possessive loops and the condition on the first character keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without this has nothing of the kind.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LABEL, _DOT = "[A-Za-z0-9-]++", r"(?: ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?|\.)"
# What the labelers propose beyond the exact rules; these run on texts whose exact matches are blotted out.
PROPOSED = {
    # name [at] host [dot] org, name (at) host.org, name at host dot org
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++"
             rf"(?: ?[\[({{] ?(?:at|AT|@) ?[\])}}] ?{_LABEL}(?:{_DOT}{_LABEL})++| at (?!(?:the|an?|this|that|our|my|your|its|his|her|their) ){_LABEL}(?: dot {_LABEL})++)",
    # 10[.]0[.]0[.]1, and eight groups of hexadecimal digits
    "ip": rf"(?<![0-9.]){_OCTET}(?:[\[(]\.[\])]{_OCTET}){{3}}(?![0-9])|(?<![0-9A-Za-z:])[0-9A-Fa-f]{{1,4}}(?::[0-9A-Fa-f]{{1,4}}){{7}}(?![0-9A-Za-z:])",
    # one number of an issuer's length and grouping, whatever stands beside it
    "card": r"(?<![0-9])(?:(?:4[0-9]|5[1-5]|2[2-7]|6[05])[0-9]{2}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([ .-]?)[0-9]{6}\2[0-9]{5})(?![0-9])",
    # +49 30 1234567 before another number, (030) 123 4567, 030/1234567, 212-555-0123, and any number after a cue word
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,12}(?:[ -][0-9]{2,12}){0,4}(?![0-9]|\.[0-9])"
             r"|(?<![0-9+.,/-])(?:\([0-9]{2,5}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,8}(?:[ -][0-9]{2,5}){0,3}(?![0-9]|[.,/-][0-9])"
             r"|(?<![0-9+.,/-])[2-9][0-9]{2}([ .-])[2-9][0-9]{2}\1[0-9]{4}(?![0-9]|[.,/-][0-9])"
             r"|(?=[0-9])(?<=(?:[Pp]hone|[Tt]el|[Cc]all|[Mm]obile|[Ff]ax)[a-z]{0,4}[.:]{0,2} {0,2})[0-9]{2,12}(?:[ /-][0-9]{2,12}){0,5}(?![0-9]|[.,/-][0-9])",
}
# Known values: common top-level domains, first digits of card issuers, country and area codes.
KNOWN = {
    "email": r"(?:\.|dot ?[\])}]? ?|\.[\])}] ?)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be)$",
    "ip": r"^(?:[1-9][0-9]?|1[0-9][0-9]|2[01][0-9]|22[0-3])[\[(]?\.|^(?:2[0-9a-f]{3}|f[cde][0-9a-f]{2}):",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?0[1-9]|\(?[2-9][0-9]{2}[) .-])",
}
# Words shortly before a candidate that speak for its kind, and words that speak against personal data.
FOR = {"email": "mail|contact|write|reach", "ip": r"\bip\b|host|server|address|login", "card": "card|visa|master|payment|carte|karte|tarjeta",
       "phone": r"phone|\btel|call|mobile|fax|contact"}
AGAINST = r"version|release|isbn|serial|order|\bno\.|\bid\b|part|invoice"
# The usual layout of each kind.
LAYOUT = {
    "email": r"^[A-Za-z0-9][^@]*[A-Za-z0-9]@[^@]*[A-Za-z]$|^[A-Za-z0-9][^ ]* ?[\[({].*[A-Za-z]$",
    "ip": r"^(?:0|[1-9][0-9]{0,2})(?:[\[(]?\.[\])]?(?:0|[1-9][0-9]{0,2})){3}$|:",
    "card": r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5})$",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]+\)[ .-]?)?[0-9]{2,}(?:[ ./-][0-9]{2,})*$",
}
EM_STEPS = 30
# How accurate each labeler is held to be at first, and how many votes that belief weighs.
BELIEF, BELIEF_VOTES = (0.95, 0.7, 0.85, 0.75), 20
# Probability from which the classifier adds a candidate.
SURE = 0.9
CONTEXT = 32
# Matches of one text are placed in blocks of this many, so that no list grows with each of them.
BLOCK = 64
SPAN = "array<struct<kind: int, begin: int, end: int, exact: boolean, proposed: boolean, votes: array<int>, look: array<int>>>"


def _exact(kind: str, hit: Column) -> Column:
    """Whether a match of the kind's pattern keeps the rule on its digits."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    n = F.length(digits)
    if kind == "ip":
        parts = F.transform(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))
    if kind == "card":
        # Luhn: from the right, every second digit counts twice, less 9 if that has two digits.
        value = lambda i: F.ascii(F.substr(digits, n - i, F.lit(1))) - 48
        doubled = lambda v: v * 2 - F.when(v > 4, 9).otherwise(0)
        total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0),
                            lambda a, i: a + F.when(i % 2 == 1, doubled(value(i))).otherwise(value(i)))
        return F.when(n.between(13, 19), total % 10 == 0).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _plausible(kind: str, hit: Column) -> Column:
    """As :func:`_exact`, for proposed candidates: e-mail addresses end in letters, phone numbers may lack a country code."""
    if kind == "email":
        return hit.rlike("[A-Za-z]{2}$")
    if kind == "phone":
        return F.length(F.regexp_replace(hit, "[^0-9]", "")).between(7, 15)
    return _exact(kind, hit) if kind == "card" else F.lit(True)


def _cut(text: Column, pattern: str) -> tuple[Column, Column]:
    """The pattern's matches, as ``gap, hit`` with the text before each, and the text after the last."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return pairs, F.element_at(gaps, -1)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once: inside lambdas Spark repeats whatever isn't a variable."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _placed(pairs: Column) -> Column:
    """``gap, hit`` with ``begin``, where the hit starts in code points."""
    size = lambda x: F.length(x["gap"]) + F.length(x["hit"])
    in_blocks = lambda xs: F.transform(F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / BLOCK).cast("int")),
                                       lambda b: F.slice(xs, b * BLOCK + 1, F.lit(BLOCK)))
    ends = lambda xs, of, start: F.aggregate(xs, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + of(x))))
    starts = lambda blocks: ends(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, x: n + size(x)), F.lit(0))

    def block(xs: Column, start: Column) -> Column:
        at = F.slice(ends(xs, size, start), F.lit(1), F.size(xs))
        return F.zip_with(xs, at, lambda x, n: F.struct(x["gap"].alias("gap"), x["hit"].alias("hit"), (n + F.length(x["gap"])).alias("begin")))
    placed = lambda blocks: F.flatten(F.zip_with(blocks, F.slice(starts(blocks), F.lit(1), F.size(blocks)), block))
    return _let(pairs, lambda xs: _let(in_blocks(xs), placed))


def _seen(kind: str, text: Column) -> Column:
    sign = text.contains(SIGNS[kind]) if SIGNS[kind] else text.rlike("[0-9]")
    return sign & (F.regexp_count(text, F.lit(PATTERNS[kind])) > 0)


def _blotted(kind: str, text: Column) -> Column:
    """The text with ``#`` for each character of the kind's exact matches."""
    pairs, rest = _cut(text, PATTERNS[kind])
    blot = lambda x: F.concat(x["gap"], F.when(_exact(kind, x["hit"]), F.repeat(F.lit("#"), F.length(x["hit"]))).otherwise(x["hit"]))
    return F.when(_seen(kind, text), F.concat(F.array_join(F.transform(pairs, blot), ""), rest)).otherwise(text)


def _found(kind: str, text: Column, proposed: bool) -> Column:
    """The kind's matches with their places and the labelers' votes: 1 for, -1 against, 0 neither."""
    pattern = (PROPOSED if proposed else PATTERNS)[kind]
    sign = lambda yes: F.when(yes, 1).otherwise(-1)

    def span(x: Column) -> Column:
        hit, before = x["hit"], F.lower(F.right(x["gap"], F.lit(CONTEXT)))
        kept = (_plausible if proposed else _exact)(kind, hit)
        context = F.when(before.rlike(AGAINST), -1).when(before.rlike(FOR[kind]), 1).otherwise(0)
        form = reduce(lambda a, b: a * 2 + b.cast("int"), [hit.contains(c) for c in " -(.+"], F.lit(0))
        beside = F.when(before.rlike("[ \n]$|^$"), 0).when(before.rlike("[:(]$"), 1).otherwise(2)
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), x["begin"].alias("begin"), (x["begin"] + F.length(hit)).alias("end"),
                        (F.lit(False) if proposed else kept).alias("exact"), F.lit(proposed).alias("proposed"),
                        F.array(sign(kept), sign(F.lower(hit).rlike(KNOWN[kind])), context, sign(hit.rlike(LAYOUT[kind]))).alias("votes"),
                        F.array(sign(kept), F.least(F.length(hit), F.lit(40)), form, context, beside).alias("look"))

    seen = F.regexp_count(text, F.lit(pattern)) > 0 if proposed else _seen(kind, text)
    return F.when(seen, F.transform(_placed(_cut(text, pattern)[0]), span)).otherwise(F.array()).cast(SPAN)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _posterior(state: Column, votes: Column) -> Column:
    """Probability of personal data given the votes, the labelers' accuracies and the prior."""
    odds = F.aggregate(F.zip_with(votes, state["right"], lambda v, a: v * _logit(a)), _logit(state["prior"]), lambda s, x: s + x)
    return 1 / (1 + F.exp(-odds))


def _reliabilities(votes: DataFrame) -> DataFrame:
    """Per kind, ``state``: the prior and each labeler's accuracy, by expectation maximisation over counted vote patterns.

    No labeler counts as worse than chance, and before the votes no candidate counts as likely.
    """
    within = lambda p, low, high: F.greatest(F.lit(low), F.least(F.lit(high), p))
    total = lambda xs, f: F.aggregate(xs, F.lit(0.0), lambda s, x: s + f(x))

    def step(state: Column, _: Column) -> Column:
        judged = F.transform("patterns", lambda x: F.struct(x["votes"].alias("votes"), x["n"].cast("double").alias("n"),
                                                            _posterior(state, x["votes"]).alias("p")))

        def accuracy(belief: Column, j: Column) -> Column:
            vote = lambda x: F.get(x["votes"], j)
            right = total(judged, lambda x: x["n"] * F.when(vote(x) == 1, x["p"]).when(vote(x) == -1, 1 - x["p"]).otherwise(0.0))
            return within((right + belief * BELIEF_VOTES) / (total(judged, lambda x: x["n"] * F.abs(vote(x))) + BELIEF_VOTES), 0.5, 0.98)
        return F.struct(within(total(judged, lambda x: x["n"] * x["p"]) / total(judged, lambda x: x["n"]), 0.02, 0.5).alias("prior"),
                        F.transform(beliefs, accuracy).alias("right"))

    beliefs = F.array(*map(F.lit, BELIEF))
    start = F.struct(F.lit(0.5).alias("prior"), beliefs.alias("right"))
    return (votes.groupBy("kind").agg(F.collect_list(F.struct("votes", "n")).alias("patterns"))
            .select("kind", F.aggregate(F.sequence(F.lit(1), F.lit(EM_STEPS)), start, step).alias("state")))


def _classifier(spans: DataFrame) -> dict[tuple[int, int, int], float]:
    """Naive Bayes weights by kind, feature and value, learnt from the labelers' combined votes; feature -1 is the kind's own odds."""
    counted = (spans.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes", "s.look")
               .agg(F.count("*").alias("n")).checkpoint())
    states = _reliabilities(counted.groupBy("kind", "votes").agg(F.sum("n").alias("n")))
    judged = counted.join(F.broadcast(states), "kind").withColumn("p", _posterior(F.col("state"), F.col("votes")))
    features = F.concat(F.array(F.struct(F.lit(-1).alias("feature"), F.lit(0).alias("value"))),
                        F.transform("look", lambda v, i: F.struct(i.alias("feature"), v.alias("value"))))
    rows = (judged.select("kind", "n", "p", F.inline(features)).groupBy("kind", "feature", "value")
            .agg(F.sum(F.col("n") * F.col("p")).alias("yes"), F.sum(F.col("n") * (1 - F.col("p"))).alias("no")).collect())
    whole = {r.kind: (r.yes + 1, r.no + 1) for r in rows if r.feature < 0}
    odds = {k: math.log(yes / no) for k, (yes, no) in whole.items()}
    # A value's share among personal data against its share among the rest, both drawn towards the average.
    return {(r.kind, r.feature, r.value): odds[r.kind] if r.feature < 0 else
            math.log((r.yes + whole[r.kind][0] / sum(whole[r.kind])) / (r.no + whole[r.kind][1] / sum(whole[r.kind]))) - odds[r.kind] for r in rows}


def personal_data(docs: DataFrame) -> DataFrame:
    """Each document's spans: ``doc_id, exact, spans``, arrays of ``kind, begin, end`` in order of kind and place.

    ``exact`` holds the matches that keep all rules; ``spans`` adds the proposed
    ones that the classifier is sure of, looked for outside the exact matches.
    Places are code points, the end exclusive.  Every row gets a result, also
    where ids repeat or are null; a null or empty text has no spans.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    found = found.select("*", F.concat(*(_found(k, F.col("text"), False) for k in KINDS)).alias("matches"), F.col("text").alias("rest"))
    # Phone matches take in the numbers behind them, so they must be blotted out before these.
    for kind in reversed(KINDS):
        found = found.withColumn("rest", _blotted(kind, F.col("rest")))
    more = F.concat(*(_found(k, F.col("rest"), True) for k in KINDS))
    found = found.select("doc_id", F.concat("matches", more).alias("spans")).checkpoint()
    weights = _classifier(found)
    added = lambda s: F.lit(False)
    if weights:
        table = F.create_map(*(F.lit(x) for (k, f, v), w in sorted(weights.items()) for x in (k * 1000 + f * 100 + v, w)))
        odds = lambda s: F.aggregate(F.transform(s["look"], lambda v, i: F.element_at(table, s["kind"] * 1000 + i * 100 + v)),
                                     F.element_at(table, s["kind"] * 1000 - 100), lambda a, w: a + w)
        added = lambda s: s["proposed"] & (F.get(s["votes"], F.lit(0)) == 1) & (odds(s) >= math.log(SURE / (1 - SURE)))
    plain = lambda xs: F.transform(xs, lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"),
                                                          s["begin"].alias("begin"), s["end"].alias("end")))
    chosen = F.array_sort(F.transform(F.filter("spans", lambda s: s["exact"] | added(s)),
                                      lambda s: F.struct(s["kind"].alias("kind"), s["begin"].alias("begin"), s["end"].alias("end"))))
    return found.select("doc_id", plain(F.filter("spans", lambda s: s["exact"])).alias("exact"), plain(chosen).alias("spans"))

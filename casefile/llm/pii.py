"""Personal data in texts: patterns, weak labellers and a classifier, all in Spark expressions.

Four strict patterns give base spans. Looser patterns propose more. Three labellers vote on
every candidate: a format rule, lists of known prefixes and endings, and cue words before
it. Expectation-maximisation over the counts of vote combinations estimates how reliable
each labeller is, and its labels train a logistic regression that accepts or rejects the
proposals. Base spans always stay.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casefile.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
# A match starts where its run of characters starts or the last match ended, and runs are
# possessive, so that long runs take linear time; the matches are those of the plain pattern.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[](?:at|@)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|\.)[)\]]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# What every match of a kind has, base or loose.
NEEDS = {"email": "@|[(\\[]at", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]|[0-9]{3}"}
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
# Known beginnings of card and phone numbers, and endings of mail domains.
KNOWN = {"email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": r"^(?!0|10\.|127\.|192\.168\.|255)", "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))", "phone": r"^(?:\+|\()"}
CUES = {"email": r"(?i)\b(?:e-?mail|contact|write|mailto)\b", "ip": r"(?i)\b(?:ip|host|address|server|from)\b", "card": r"(?i)\b(?:card|visa|credit|payment)\b", "phone": r"(?i)\b(?:phone|tel|call|mobile|fax)\b"}
CONTEXT = 40
# Matches of a text are counted in blocks of this many, so that their places take little longer than the matches.
BLOCK = 300


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    length = F.length(_digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), "phone": length.between(8, 15),
            "card": length.between(16, 19) & F.call_function("luhn_check", _digits(match))}[kind]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda n, x: n + x)


def matches(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """All leftmost matches, only valid ones of a base pattern, with code point ranges and votes."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)

    def each(found: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            # Everything before a match: whole blocks of matches with their gaps, the rest of its own block, its gap.
            block = F.floor(i / BLOCK).cast("int")
            start = _sum(F.slice(found["blocks"], 1, block)) + _sum(F.slice(found["sizes"], block * BLOCK + 1, i - block * BLOCK)) + F.length(found["gaps"][i])
            before = F.right(found["gaps"][i], F.lit(CONTEXT))
            valid = _valid(kind, match)
            return F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"), (valid & F.lit(base)).alias("base"),
                            F.array(vote(valid, ~valid), vote(match.rlike(KNOWN[kind]), ~match.rlike(KNOWN[kind])), vote(before.rlike(CUES[kind]), F.lit(False))).alias("votes"))

        spans = F.transform(found["matches"], span)
        return F.filter(spans, lambda s: s["base"]) if base else spans

    def with_sizes(found: Column) -> Column:
        sizes = F.zip_with(found["matches"], F.slice(found["gaps"], 1, F.size(found["matches"])), lambda m, g: F.length(m) + F.length(g))
        return F.struct(found["matches"].alias("matches"), found["gaps"].alias("gaps"), sizes.alias("sizes"))

    def with_blocks(found: Column) -> Column:
        last = F.floor(F.size(found["matches"]) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda b: _sum(F.slice(found["sizes"], b * BLOCK + 1, BLOCK)))
        return F.struct(found["matches"].alias("matches"), found["gaps"].alias("gaps"), found["sizes"].alias("sizes"), blocks.alias("blocks"))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("gaps"))
    none = F.expr("cast(array() as array<struct<kind:int,start:int,end:int,base:boolean,votes:array<int>>>)")
    return F.when(text.rlike(NEEDS[kind]), _let(_let(_let(found, with_sizes), with_blocks), each)).otherwise(none)


def reliabilities(patterns: list[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """Posterior probability of personal data for each combination of votes, by
    expectation-maximisation over combinations and their counts."""
    belief = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    for _ in range(rounds):
        score = []
        for side in (belief, [1 - b for b in belief]):
            weight = sum(n * b for (_, n), b in zip(patterns, side))
            chance = [{v: (1 + sum(n * b for (votes, n), b in zip(patterns, side) if votes[i] == v)) / (3 + weight) for v in (-1, 0, 1)} for i in range(len(patterns[0][0]))]
            score.append([math.log(1 + weight) + sum(math.log(c[v]) for c, v in zip(chance, votes)) for votes, _ in patterns])
        belief = [1 / (1 + math.exp(min(500, no - yes))) for yes, no in zip(*score)]
    return belief


def _accepts(candidates: DataFrame):
    """A column function that classifies a candidate; trained on counts of vote patterns."""
    counted = candidates.select(F.explode("found").alias("c")).groupBy("c.votes").count().orderBy("votes").collect()
    if not counted:
        return lambda c: F.lit(False)
    patterns = [(tuple(r.votes), r["count"]) for r in counted]  # at most 27 rows
    rows = [(float(label), n * (b if label else 1 - b), Vectors.dense(votes)) for (votes, n), b in zip(patterns, reliabilities(patterns)) for label in (0, 1)]
    data = candidates.sparkSession.createDataFrame(rows, ["label", "weight", "features"])
    model = LogisticRegression(weightCol="weight", regParam=0.01).fit(data)
    return lambda c: sum((F.lit(float(w)) * c["votes"][i] for i, w in enumerate(model.coefficients)), F.lit(float(model.intercept))) > 0


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of mail addresses, IP addresses, card numbers and phone numbers.

    Returns ``id_col, base, spans``, one row per input row: arrays of ``kind, start, end``
    (an index into ``KINDS``, code points, end exclusive) in order of kind and start.
    ``spans`` has the base spans and the accepted proposals that overlap none of them. A
    null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.concat(*(matches(text, k, BASE[k], True) for k in KINDS), *(matches(text, k, LOOSE[k], False) for k in LOOSE))
    rows = stored(docs.select(F.col(id_col).alias("id"), found.alias("found")), "personal-data")
    accepts = _accepts(rows)
    place = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    base = F.array_sort(F.transform(F.filter("found", lambda c: c["base"]), place))
    more = F.array_distinct(F.transform(F.filter("found", lambda c: ~c["base"] & accepts(c)), place))
    apart = F.filter("more", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return rows.select("id", base.alias("base"), more.alias("more")).select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

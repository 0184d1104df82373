"""Personal data in texts: exact patterns, and boosted trees that judge further candidates by their form and surroundings.

All work on texts is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passline.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]

# A match may start where no earlier start in the same run exists, or right after another match. That changes no
# result, but a long run without a match is read once instead of once for each of its characters.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_NEEDS = {"email": ("@",), "phone": ("+",)}

#: Wide patterns whose matches are candidates, with the kinds they may be.
_AROUND = r" \t\n\x0B\f\r@<>,;()\[\]"
CANDIDATES = {
    rf"(?:(?<![^{_AROUND}])|\G)[^{_AROUND}]++(?:@[^{_AROUND}]*[^{_AROUND}.:!?'\"]| ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)": ["email"],
    r"(?:(?<![0-9])|\G)[+(]{0,2}[0-9](?:[ ().\-/]{0,3}[0-9]){6,}+": ["ip", "card", "phone"],
}

#: Other forms in which people write what the exact patterns find, each as a pattern and what to put in its place.
OTHER_FORMS = {
    "email": [("@", " (at) "), ("@", "(at)"), ("@", " [at] ")],
    "phone": [(r"^\+", ""), (r"^\+[0-9]{1,3}[ .-]+", "")],
}


def _matches(text: Column, pattern: str, needs: tuple[str, ...] = ()) -> Column:
    """Every match with its start and end in code points, and up to 12 characters before it.

    Texts without any of ``needs`` (without a digit, if none are given) are passed over.

    The text between matches and the matches themselves take turns; adding up their lengths gives the places.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    turns = F.zip_with(gaps, found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), match.alias("match"), F.right(gap, F.lit(12)).alias("before")))
    kind = "struct<start:int,end:int,match:string,before:string>"
    empty = F.array().cast(f"array<{kind}>")

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + turn["gap"]
        end = start + F.coalesce(F.length(turn["match"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(turn["match"].isNull(), done["spans"]).otherwise(F.array_append(
            done["spans"], F.struct(start.alias("start"), end.alias("end"), turn["match"].alias("match"), turn["before"].alias("before")).cast(kind))).alias("spans"))

    spans = F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    may = reduce(or_, (F.contains(text, F.lit(n)) for n in needs)) if needs else text.rlike("[0-9]")
    return F.when(may, spans).otherwise(empty)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _holds(kind: str, match: Column) -> Column:
    """Whether a match of the kind's pattern is valid."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    return F.length(_digits(match)).between(9, 15) if kind == "phone" else F.lit(True)


def exact_spans(text: Column) -> Column:
    """Valid matches of all kinds' patterns, by start and then kind, as (start, kind, end); ``kind`` is a place in ``KINDS``."""
    def of_kind(n: int, kind: str) -> Column:
        valid = F.filter(_matches(text, PATTERNS[kind], _NEEDS.get(kind, ())), lambda m: _holds(kind, m["match"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end")))

    return F.sort_array(F.concat(*(of_kind(n, kind) for n, kind in enumerate(KINDS))))


FEATURES = ["kind", "length", "digits", "dots", "dashes", "spaces", "brackets", "plus", "longest_run", "letters_before", "quoted", "cue"]


def candidates(text: Column) -> Column:
    """Spans that may be personal data, once for each kind they may be, with features of their form and of what precedes them."""
    def count(match: Column, characters: str) -> Column:
        return F.length(match) - F.length(F.regexp_replace(match, f"[{characters}]", ""))

    def described(kind: int, m: Column) -> Column:
        match, before = m["match"], m["before"]
        values = {
            "kind": F.lit(kind), "length": F.length(match), "digits": count(match, "0-9"), "dots": count(match, "."),
            "dashes": count(match, "-"), "spaces": count(match, " "), "brackets": count(match, "()"), "plus": count(match, "+"),
            "longest_run": F.array_max(F.transform(F.split(match, "[^0-9]+"), lambda run: F.length(run))),
            "letters_before": before.rlike("[A-Za-z]$").cast("int"), "quoted": before.rlike("[\"'=:/#_]$").cast("int"),
            "cue": before.rlike("(?i)(tel|phone|call|fax|card|visa|mail|ip|addr)[a-z]*[ :.]*$").cast("int"),
        }
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), *(values[f].cast("double").alias(f) for f in FEATURES))

    def as_kind(n: int):
        return lambda m: described(n, m)

    found = []
    for pattern, kinds in CANDIDATES.items():
        matches = _matches(text, pattern, ("@", "at)", "at]") if kinds == ["email"] else ())
        found += [F.transform(matches, as_kind(KINDS.index(kind))) for kind in kinds]
    return F.concat(*found)


@dataclass
class SpanJudge:
    """Boosted trees over candidate features, and the score from which each kind is redacted (none: never)."""

    trees: list[tuple[float, object]] = field(default_factory=list)
    least: dict[int, float] = field(default_factory=dict)

    def score(self, candidate: Column) -> Column:
        """The trees as one expression, so that candidates are judged in place."""
        total = F.lit(0.0)
        for weight, tree in self.trees:
            total = total + weight * _branch(tree, candidate)
        return 1 / (1 + F.exp(-2 * total))

    def chosen(self, spans: Column, exact: Column) -> Column:
        """Candidates that score enough and touch no exact span, as (start, kind, end)."""
        if not self.least:
            return F.array().cast("array<struct<start:int,kind:int,end:int>>")
        least = F.lit(2.0)
        good = F.filter(spans, lambda c: (self.score(c) >= self._least(c, least)) & ~F.exists(
            exact, lambda e: (e["start"] < c["end"]) & (c["start"] < e["end"])))
        return F.array_distinct(F.transform(good, lambda c: F.struct(
            c["start"].alias("start"), c["kind"].cast("int").alias("kind"), c["end"].alias("end"))))

    def _least(self, candidate: Column, otherwise: Column) -> Column:
        for kind, least in self.least.items():
            otherwise = F.when(candidate["kind"] == kind, least).otherwise(otherwise)
        return otherwise


def _branch(node, candidate: Column) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, left, right = node
    return F.when(candidate[feature] <= threshold, _branch(left, candidate)).otherwise(_branch(right, candidate))


def _tree(node) -> object:
    """A fitted tree's nodes as (feature, threshold, lower side, upper side), with numbers as leaves."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _rewritten(text: Column, exact: Column) -> Column:
    """Candidates that are exact spans written in another form, each between the characters that surround it in the text."""
    def other(kind: str, pattern: str, new: str):
        def form(e: Column) -> Column:
            before = F.substring(text, F.greatest(e["start"] - 23, F.lit(1)), F.least(e["start"], F.lit(24)))
            old = F.substring(text, e["start"] + 1, e["end"] - e["start"])
            return F.struct(before.alias("before"), F.regexp_replace(old, pattern, new).alias("form"), old.alias("old"),
                            F.substring(text, e["end"] + 1, F.lit(12)).alias("after"))

        n = KINDS.index(kind)
        forms = F.filter(F.transform(F.filter(exact, lambda e: e["kind"] == n), form), lambda f: f["form"] != f["old"])
        return F.flatten(F.transform(forms, lambda f: F.filter(
            candidates(F.concat(f["before"], f["form"], f["after"])), lambda c: (c["kind"] == n) & (c["start"] == F.length(f["before"])) & (
                c["end"] == F.length(f["before"]) + F.length(f["form"])))))

    return F.concat(*(other(kind, *form) for kind, forms in OTHER_FORMS.items() for form in forms))


def _form() -> Column:
    """How a candidate is written, null if neither that nor a word before it tells it from any other number or text."""
    marks = F.col("dots") + F.col("dashes") + F.col("spaces") + F.col("brackets")
    address = F.when((F.col("brackets") > 0) & (F.col("dots") > 0), "at")
    number = F.when(marks + F.col("cue") > 0, F.concat_ws(" ", "digits", "dots", "dashes", "spaces", "brackets", F.when(marks == 0, "cue")))
    return F.when(F.col("kind") == KINDS.index("email"), address).otherwise(number)


def _lesson(text: Column) -> Column:
    """All candidates of a text and all of its exact spans in other forms, with ``label`` (1 for right ones) and ``rewritten``."""
    def marked(found: Column, label, rewritten: bool) -> Column:
        return F.transform(found, lambda c: F.struct(
            *(c[name].alias(name) for name in FEATURES), label(c).alias("label"), F.lit(rewritten).alias("rewritten")))

    def right(exact: Column):
        return lambda c: F.exists(exact, lambda e: (e["start"] == c["start"]) & (e["end"] == c["end"]) & (e["kind"] == c["kind"])).cast("double")

    return F.flatten(F.transform(F.array(exact_spans(text)), lambda exact: F.concat(
        marked(candidates(text), right(exact), False), marked(_rewritten(text, exact), lambda c: F.lit(1.0), True))))


def trained(docs: DataFrame, precision: float = 0.95, id_col: str = "doc_id", text_col: str = "text") -> SpanJudge:
    """Learns from candidates which ones look like valid spans, and from others how far to trust that.

    A candidate counts as right if it is an exact span of its kind, or one rewritten in another form where it stood. Other
    candidates count as wrong, but those written like a rewritten span may be right and are left out. So are rewritten
    spans that look like any other number. The trees see form and surroundings only, not the checks that made a span exact.

    Every document counts: two thirds are learned from. On the rest, each kind's threshold is the lowest score of one half
    or more from which at least ``precision`` of the candidates are right; for kinds with other forms, exact spans don't
    count there. A kind that never gets there adds nothing. Without right or without wrong candidates there is nothing to
    learn, and nothing is added.

    Candidates with equal features are one row with their number as its weight, so the trees read few rows however many documents there are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.pmod(F.xxhash64(id_col, F.lit(2)), F.lit(3)).alias("part"), F.explode_outer(_lesson(text)).alias("c")).where(
        "c is not null").select("part", "c.*")  # a plain explode would work candidates out twice, first to leave out texts without any
    counted = stored(found.groupBy("part", *FEATURES, "label", "rewritten").agg(F.count("*").cast("double").alias("n")), "span-candidates")
    formed = counted.withColumn("form", _form())
    known = formed.where("rewritten and form is not null").select("kind", "form").distinct().withColumn("known", F.lit(True))
    rows = stored(formed.join(known, ["kind", "form"], "left").where(
        F.when(F.col("rewritten"), F.col("form").isNotNull()).otherwise((F.col("label") == 1) | F.col("known").isNull())).drop("known"), "span-lesson")
    lesson = rows.where("part > 0")
    if lesson.agg(F.count_distinct("label")).first()[0] < 2:
        return SpanJudge()
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(lesson)
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=1, weightCol="n").fit(vectors.select("features", "label", "n"))
    judge = SpanJudge([(float(w), _tree(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)])
    changing = F.col("kind").isin([KINDS.index(kind) for kind in OTHER_FORMS])
    test = rows.where("part = 0").where(F.col("rewritten") | (F.col("label") == 0) | ~changing).select(
        "kind", "label", "n", judge.score(F.struct(*FEATURES)).alias("score"))
    bins = test.groupBy("kind", F.floor(F.col("score") * 100).alias("bin")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect()
    for kind in range(len(KINDS)):
        n = right = 0
        for row in sorted((b for b in bins if b["kind"] == kind), key=lambda b: -b["bin"]):
            n, right = n + row["n"], right + row["right"]
            if right >= precision * n and row["bin"] >= 50:
                judge.least[kind] = row["bin"] / 100
    return judge


def personal_spans(text: Column, judge: SpanJudge) -> Column:
    """A struct of two arrays of (start, kind, end), by start and then kind: ``exact`` and ``all``.

    Places count code points and the end is exclusive. ``exact`` are the valid matches of the patterns; ``all`` adds the
    candidates that the judge selects. Null and empty texts have none.
    """
    text = F.coalesce(text, F.lit(""))
    both = F.struct(exact_spans(text).alias("exact"), candidates(text).alias("found"))
    return F.transform(F.array(both), lambda b: F.struct(
        b["exact"].alias("exact"), F.sort_array(F.concat(b["exact"], judge.chosen(b["found"], b["exact"]))).alias("all")))[0]


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def step(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        kept = F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), names[span["kind"]])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(new, kept).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) <= 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of exact spans, and all spans that would be redacted."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", personal_spans(F.col("text"), trained(docs)).alias("spans")).select("doc_id", "spans.*")
    kinds = F.transform("exact", lambda s: s["kind"])
    counts = [(F.size("exact") - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))

"""Secrets in texts, found by regular expressions behind a trigram index.

From each rule's expression follows which runs of three characters any match must contain: a
choice of sets of trigrams.  An inverted index lists, for these trigrams, the documents that
hold them; only documents that hold a whole set are searched with the rule.  Rules without such
trigrams search every document.  All of it runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.llm.common import whole_text
from trackweave.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Up to the line that ends the key, or to the end of the text without one.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[\s\S]*?(?:-----END [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----|(?![\s\S]))"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]
#: Ways through an expression that are followed apart; beyond this a part counts as unknown text.
MOST_WAYS = 64
#: Up to so many documents that may hold an indexed secret, the list of them goes to every task.
MOST_BROADCAST = 500_000

Ways = list[tuple[frozenset[str], str]]  # trigrams so far, and known text up to here


def trigram_sets(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all of at least one set.

    An empty list means that some match may hold no known trigram at all.
    """

    def end(way: tuple[frozenset[str], str]) -> frozenset[str]:
        grams, text = way
        return grams | {text[i:i + 3] for i in range(len(text) - 2)}

    def unknown(ways: Ways) -> Ways:
        return list({(end(way), "") for way in ways})

    def follow(ways: Ways, tokens) -> Ways:
        for kind, value in tokens:
            before = ways
            if kind is kinds.LITERAL:
                ways = [(grams, text + chr(value).lower()) for grams, text in ways]
            elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
                ways = [way for option in value for way in follow(before, [option])]
            elif kind is kinds.SUBPATTERN:
                ways = follow(ways, value[3])
            elif kind is kinds.BRANCH:
                ways = [way for option in value[1] for way in follow(before, option)]
            elif kind is kinds.MAX_REPEAT and value[1] == 1:
                ways = before * (value[0] == 0) + follow(before, value[2])
            elif kind is not kinds.AT:
                ways = unknown(ways)
            if len(ways) > MOST_WAYS:
                ways = unknown(before)
        return ways

    sets = {end(way) for way in follow([(frozenset(), "")], parser.parse(pattern))}
    smallest = [grams for grams in sets if not any(other < grams for other in sets)]
    return [] if frozenset() in sets else sorted(smallest, key=sorted)


def trigram_index(documents: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index ``gram, doc_id`` for these trigrams, letters in lower case."""

    def held(text: Column) -> Column:
        return F.array_compact(F.array(*(F.when(text.contains(gram), gram) for gram in grams)))

    # As the variable of a function the lower-case text is made once, not for every trigram.
    lower = F.transform(F.array(F.lower(whole_text())), held)[0]
    return documents.select(F.explode(lower).alias("gram"), "doc_id")


def candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame | None:
    """``doc_id, kinds``: the indexed rules that a document may match, from intersected postings."""
    sets = [(rule.kind, number, gram, len(grams)) for rule in rules
            for number, grams in enumerate(trigram_sets(rule.pattern)) for gram in sorted(grams)]
    if not sets:
        return None
    wanted = documents.sparkSession.createDataFrame(sets, "kind string, number int, gram string, needed int")
    postings = trigram_index(documents, sorted({gram for _, _, gram, _ in sets})).distinct()
    return (postings.join(F.broadcast(wanted), "gram")  # a few rows for each rule
            .groupBy("doc_id", "kind", "number").agg(F.count("*").alias("held"), F.first("needed").alias("needed"))
            .where("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule, order: int) -> Column:
    """``start, order, end, kind`` of a rule's matches, left to right, in characters."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(part["value"]) >= max(rule.least, 1), F.concat(state["spans"], F.array(found))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    all_matches = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), all_matches).otherwise(none)


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``documents`` with a column ``secret_spans``: start, order of the rule, end and kind, sorted.

    Starts and ends count characters; an end is the first character after.  Matches of one rule
    don't overlap, those of different rules may.  Null text counts as empty, every row gives one
    row, and an existing column ``secret_spans`` is replaced.  Rows without an id are searched
    with all rules.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.drop("secret_spans").select(F.struct("*").alias("row"))
    found = candidates(documents.select("doc_id", "text"), rules)
    if found is None:
        rows = rows.withColumn("kinds", F.lit(None).cast("array<string>"))
    else:
        found = found.checkpoint()
        if found.count() <= MOST_BROADCAST:  # then the texts stay where they are
            found = F.broadcast(found)
        rows = rows.join(found, F.col("row.doc_id") == F.col("doc_id"), "left")
    each = []
    for order, rule in enumerate(rules):
        spans = matches(whole_text("row.text"), rule, order)
        if trigram_sets(rule.pattern):
            none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
            spans = F.when(F.col("row.doc_id").isNull() | F.array_contains("kinds", rule.kind), spans).otherwise(none)
        each.append(spans)
    return rows.select("row.*", F.array_sort(F.concat(*each)).alias("secret_spans"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every span of ``secret_spans`` replaced in the text and ``n_chars`` to match."""
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        before = F.concat(state["text"], F.substr("text", state["at"], span["start"] + 1 - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"] + 1).alias("at"),
                        F.when(span["start"] + 1 >= state["at"], before).otherwise(state["text"]).alias("text"))

    masked = F.aggregate("secret_spans", start, add, lambda state: F.concat(state["text"], F.substr("text", state["at"])))
    changed = F.size("secret_spans") > 0
    out = documents.withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
    return out.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))

"""Finding secrets through a trigram index derived from the rules.

Every rule is a regular expression. From it follows a Boolean query: the
trigrams that any match must contain, as alternatives of sets. The index lists,
for each trigram that some rule asks for, the documents that contain it.
Intersecting these lists leaves a rule's candidates, and only their texts are
searched with its expression. A rule without a mandatory trigram searches all
texts.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from re import _parser as regex_parser  # the syntax tree of an expression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.common import materialize

MASK = "[SECRET]"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
MOST_ALTERNATIVES = 64  # beyond this, a longer literal is cut into a shorter one


@dataclass(frozen=True)
class Rule:
    """``group`` of a match needs ``least`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Order matters: it ranks spans that start at the same character.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # a run of 24 or more
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which every match contains at least one set whole.

    An empty list means that a match need not contain any trigram.
    """
    best: list[frozenset[str]] = []

    def literals(tree) -> list[str] | None:
        """All texts that a part of the expression can match, if they are few."""
        found = [""]
        for kind, value in tree:
            kind = str(kind)
            if kind == "LITERAL":
                part = [chr(value).lower()]
            elif kind == "SUBPATTERN":
                part = literals(value[-1])
            elif kind == "BRANCH":
                options = [literals(x) for x in value[1]]
                part = None if None in options else sum(options, [])
            elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                part = [chr(v).lower() for _, v in value]
            elif kind == "MAX_REPEAT" and value[1] == 1:
                inner = literals(value[2])
                part = inner and (inner if value[0] else ["", *inner])
            else:
                part = None
            if part is None or len(found) * len(part) > MOST_ALTERNATIVES:
                return None
            found = [a + b for a in found for b in part]
        return found

    run: list = []
    for item in [*regex_parser.parse(pattern), None]:
        longer = literals([*run, item]) if item is not None else None
        if longer is not None:
            run.append(item)
            continue
        sets = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in literals(run)}
        # How rare a run is can't be known; the one whose shortest alternative is longest serves.
        if frozenset() not in sets and (not best or min(map(len, sets)) > min(map(len, best))):
            best = sorted((x for x in sets if not any(y < x for y in sets)), key=sorted)
        run = [item] if item is not None and literals([item]) is not None else []
    return best


def candidates(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, rules``: for each document, the indexed rules that may match in its text."""
    queries = [(rule.kind, number, trigram, len(wanted)) for rule in rules
               for number, wanted in enumerate(mandatory_trigrams(rule.pattern))
               for trigram in wanted]
    trigrams = sorted({q[2] for q in queries})
    postings = (docs.select("doc_id", F.lower("text").alias("low"))
                .select("doc_id", F.explode(F.array_compact(F.array(
                    *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]
                    or [F.lit(None).cast("string")]))).alias("trigram")))
    query = F.create_map(*itertools.chain.from_iterable(
        (F.lit(t), F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(n).alias("part"),
                                      F.lit(size).alias("size"))
                             for k, n, x, size in queries if x == t])) for t in trigrams))
    if not trigrams:
        return docs.select("doc_id", F.array().cast("array<string>").alias("rules")).limit(0)
    return (postings.select("doc_id", "trigram", F.inline(F.element_at(query, F.col("trigram"))))
            .groupBy("doc_id", "rule", "part", "size")
            .agg(F.count_distinct("trigram").alias("found")).where("found = size")
            .groupBy("doc_id").agg(F.collect_set("rule").alias("rules")))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def block_width(items: Column) -> Column:
    """Items per block, so that neither the blocks nor their number get large."""
    return F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")


def before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What all numbers before each one combine to, from 0.

    A list that grows in an aggregate is copied at every step, so the numbers are
    taken in blocks, and the blocks' results are then combined in the same way.
    """
    def scan(items: Column) -> Column:
        start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(items, start, lambda state, x: F.struct(
            combine(state["all"], x).alias("all"),
            F.concat(state["before"], F.array(state["all"])).alias("before")))

    def in_blocks(items: Column) -> Column:
        width = block_width(items)
        firsts = F.sequence(F.lit(1), F.size(items), width)
        blocks = F.transform(firsts, lambda first: scan(F.slice(items, first, width)))
        return bound(blocks, lambda each: F.flatten(F.zip_with(
            each, scan(F.transform(each, lambda block: block["all"]))["before"],
            lambda block, base: F.transform(block["before"], lambda x: combine(x, base)))))

    return bound(numbers, lambda items: F.when(F.size(items) > 0, in_blocks(items))
                 .otherwise(F.array().cast("array<int>")))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches from left to right as structs ``start, rank, end, kind``, in characters."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def measure(gap: Column, match: Column) -> Column:
        secret = F.regexp_extract(match, rule.pattern, rule.group)
        return F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("size"),
                        (F.char_length(secret) >= rule.least).alias("counts"))

    def locate(pairs: Column) -> Column:
        offsets = before_each(F.transform(pairs, lambda p: p["gap"] + p["size"]),
                              lambda a, b: a + b)
        located = F.zip_with(pairs, offsets, lambda p, at: F.when(p["counts"], F.struct(
            (at + p["gap"]).alias("start"), F.lit(order).alias("rank"),
            (at + p["gap"] + p["size"]).alias("end"), F.lit(rule.kind).alias("kind"))))
        return F.array_compact(located).cast(SPANS)

    pairs = bound(found, lambda matches: F.zip_with(
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)), matches, measure))
    return F.when(F.rlike(text, F.lit(rule.pattern)), bound(pairs, locate)) \
        .otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents plus ``found``: spans ``start, rank, end, kind`` in order of start and rule.

    A null text has no spans. Columns named found are replaced.
    """
    marked = materialize(candidates(docs, rules), "secret-candidates")
    marked = marked.select(F.col("doc_id").alias("of"), F.col("rules").alias("due"))
    text = F.coalesce("text", F.lit(""))
    rows = (docs.drop("found").select(F.struct("*").alias("doc"), "doc_id", text.alias("text"))
            .join(marked, F.col("doc_id").eqNullSafe(F.col("of")), "left"))
    empty = F.array().cast(SPANS)
    each = [spans(F.col("text"), rule, n) if not mandatory_trigrams(rule.pattern) else
            F.when(F.array_contains("due", rule.kind), spans(F.col("text"), rule, n))
            .otherwise(empty) for n, rule in enumerate(rules)]
    return rows.select("doc.*", F.sort_array(F.concat(*each)).alias("found"))


def listing(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts by base rule, a digest of the base spans and all spans as text."""
    base = F.filter("found", lambda s: s["rank"] < len(BASE_RULES))
    rows = find_secrets(docs.select("doc_id", "text")).select("doc_id", "found", base.alias("base"))
    return rows.select(
        "doc_id", *[F.expr(f"size(filter(base, s -> s.rank = {n}))").cast("long")
                    .alias(f"n_{rule.kind}") for n, rule in enumerate(BASE_RULES)],
        F.sha2(listing(F.col("base")), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"))


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK) -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``.

    Overlapping spans are replaced once. A column n_chars follows the new text.
    """
    def gaps(found: Column) -> Column:
        """What lies before each secret, unless it starts inside an earlier one."""
        ends = before_each(F.transform(found, lambda s: s["end"]), F.greatest)
        return F.array_compact(F.zip_with(found, ends, lambda s, at: F.when(
            s["start"] >= at, F.struct(at.alias("at"), s["start"].alias("upto")))))

    def masked_part(part: Column) -> Column:
        # Finding a character means counting from the start, so each block gets its own text.
        first, last = part[0]["at"], F.element_at(part, -1)["upto"]
        return bound(F.substring(F.col("text"), first + 1, last - first), lambda own: F.array_join(
            F.transform(part, lambda g: F.concat(
                F.substring(own, g["at"] - first + 1, g["upto"] - g["at"]), F.lit(mask))), ""))

    def in_parts(all_gaps: Column) -> Column:
        width = block_width(all_gaps)
        return F.array_join(F.transform(
            F.sequence(F.lit(1), F.size(all_gaps), width),
            lambda first: bound(F.slice(all_gaps, first, width), masked_part)), "")

    last_end = F.array_max(F.transform("found", lambda s: s["end"]))
    end = F.concat(bound(gaps(F.col("found")), in_parts),
                   F.substring(F.col("text"), last_end + 1, F.char_length("text")))
    clean = F.when(F.size("found") > 0, end).otherwise(F.col("text"))
    masked = find_secrets(docs, rules).withColumn("text", clean).drop("found")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        length = F.char_length("text").cast(kind)
        masked = masked.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                                   .otherwise(length))
    return masked.select(*docs.columns)

"""Credentials in documents, found through a trigram index.

From every rule's pattern follows which three-letter sequences a text must hold to match it: a
choice of sets, any one of which must be there in full. The index lists the documents of each
such trigram; intersecting the lists leaves few documents to run the pattern on. A rule without a
sure trigram is run on every document. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A literal part of a pattern is given up when it can be spelled in more ways than this.
MOST_SPELLINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of its groups (0: the whole match).

    Matches are taken from left to right without overlap; those with too short a group are dropped
    afterwards. The pattern must mean the same to Java and Python and can't match an empty text.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0


#: Assignments to a name that speaks of a credential, cloud access keys, and long hexadecimal runs.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)


def _spellings(items: list) -> set[str] | None:
    """All texts that a piece of a parsed pattern matches, or None if there are many."""
    texts = {""}
    for kind, of in items:
        name = str(kind)
        if name == "LITERAL":
            more = {chr(of)}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in of):
            more = {chr(c) for _, c in of}
        elif name == "SUBPATTERN":
            more = _spellings(of[3])
        elif name == "BRANCH":
            each = [_spellings(b) for b in of[1]]
            more = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and of[1] == 1:
            more = _spellings(of[2])
            more = more and (more | {""} if of[0] == 0 else more)
        else:
            more = None
        if more is None or len(texts) * len(more) > MOST_SPELLINGS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a lower-cased text must hold to match ``pattern``.

    Of each element of the list, at least one set of trigrams must be there in full. An empty list
    says nothing: any text may match.
    """
    needs, texts = [], {""}

    def settle() -> None:
        sets = {frozenset(t[i : i + 3].lower() for i in range(len(t) - 2)) for t in texts}
        if frozenset() not in sets:
            needs.append({s for s in sets if not any(other < s for other in sets)})
        texts.clear()
        texts.add("")

    for item in patterns.parse(pattern):
        more = _spellings([item])
        if more is None or len(texts) * len(more) > MOST_SPELLINGS:
            settle()
        if more is None and str(item[0]) == "MAX_REPEAT" and item[1][0] > 0:
            more = _spellings(item[1][2])  # at least once, but what follows may be another round
            if more is not None and len(more) <= MOST_SPELLINGS:
                texts.clear()
                texts.update(more)
                settle()
        elif more is not None:
            longer = {a + b for a in texts for b in more}
            texts.clear()
            texts.update(longer)
    settle()
    return needs


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``trigram, doc_id`` for each of ``trigrams`` that a row's text holds in any case."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id, kinds``: the documents that may match a rule with sure trigrams, and the kinds of those rules."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    postings = trigram_postings(docs, sorted({t for q in queries.values() for need in q for s in need for t in s}))
    lists = postings.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("trigram").alias("held"))

    def full(trigrams: frozenset[str]) -> Column:
        return reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(trigrams)])

    def matches(query: list[set[frozenset[str]]]) -> Column:
        return reduce(Column.__and__, [reduce(Column.__or__, [full(s) for s in sorted(need, key=sorted)]) for need in query])

    kinds = F.array_compact(F.array(*[F.when(matches(q), F.lit(k)) for k, q in queries.items()]))
    return lists.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body).getItem(0)


def running_sums(numbers: Column, stretch: int = 64) -> Column:
    """For each element of an array of ints, the sum up to and with it.

    Sums are appended to arrays of one ``stretch`` each, since appending copies an array.
    """

    def sums(of: Column, start: Column) -> Column:
        """``start``, then the running sums from there."""
        return F.aggregate(of, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def cut(all_: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / stretch).cast("int")), lambda i: F.slice(all_, i * stretch + 1, stretch))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda total, x: total + x))
        return F.flatten(F.zip_with(parts, F.slice(sums(totals, F.lit(0)), 1, F.size(parts)), lambda p, start: F.slice(sums(p, start), 2, stretch)))

    return _let(_let(numbers, cut), joined)


def matched_spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches ``text``: an array of ``start, end`` in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    found = F.filter(found, lambda x: x["match"].isNotNull())

    def span(x: Column, end: Column) -> Column:
        return F.struct((end - F.length(x["match"])).alias("start"), end.alias("end"), F.length(x["part"]).alias("size"))

    spans = _let(found, lambda all_: F.zip_with(all_, running_sums(F.transform(all_, lambda x: F.length(x["before"]) + F.length(x["match"]))), span))
    return F.transform(F.filter(spans, lambda x: x["size"] >= rule.least), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and one column for each rule, named for its kind, with the spans of its matches.

    Every row of ``docs`` is there, with empty arrays where nothing was found, as in empty and NULL
    texts. Rows that share a ``doc_id`` are searched one by one.
    """
    indexed = {r.kind for r in rules if trigram_query(r.pattern)}
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if indexed:
        may = candidates(whole, rules)
        whole = whole.join(may, whole["doc_id"].eqNullSafe(may["id"]), "left")
    empty = F.array().cast("array<struct<start:int,end:int>>")
    spans = {r.kind: matched_spans(F.col("text"), r) for r in rules}
    return whole.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *[(F.when(F.array_contains("kinds", k), s).otherwise(empty) if k in indexed else s).alias(k) for k, s in spans.items()],
    )


def span_list(kinds: list[str]) -> Column:
    """The spans of some kinds as one text, ``kind:start:end`` by start and then in the order of ``kinds``."""

    def tagged(i: int) -> Column:
        return F.transform(F.col(kinds[i]), lambda x: F.struct(x["start"].alias("start"), F.lit(i).alias("kind"), x["end"].alias("end")))

    names = F.array(*map(F.lit, kinds))
    said = F.transform(F.array_sort(F.concat(*map(tagged, range(len(kinds))))), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"]))
    return F.array_join(said, ",")

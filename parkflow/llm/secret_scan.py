"""Search for secrets with many patterns, by an inverted index of trigrams.

A pattern like ``ghp_[A-Za-z0-9]{36}`` can only match where the trigrams "ghp" and
"hp_" occur.  Each pattern is turned into such a condition: one or more sets of
trigrams, of which one must occur as a whole.  The corpus is indexed by the
trigrams that the conditions name, their lists of texts are intersected, and
only the texts found are searched with the pattern.  Patterns that demand no
trigram are searched for in every text.

Everything that touches the corpus is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.session import checkpoint_dir

#: Sets of trigrams, of which at least one must occur as a whole.
Condition = frozenset[frozenset[str]]
ALWAYS: Condition = frozenset([frozenset()])
MOST_STRINGS = 64
SPANS = "array<struct<kind: string, start: int, stop: int>>"
#: A common text's rows are dealt to this many parts.
PARTS = 16


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the pattern's ``group`` must be for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


#: Passwords and keys in settings, and the formats of well-known services.  Ties between spans follow this order.
RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("bearer", r"(?i:authorization:\x20*bearer)\x20+[A-Za-z0-9._~+/-]{16,}"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:[^\s:/@]{3,100}@"),
]


def weakest(terms: Iterable[frozenset[str]]) -> Condition:
    """The condition without terms that demand all of another term and more."""
    terms = set(terms)
    return frozenset(t for t in terms if not any(other < t for other in terms))


def both(a: Condition, b: Condition) -> Condition:
    """Both conditions; only the first if there would be too many terms."""
    return weakest(x | y for x in a for y in b) if len(a) * len(b) <= MOST_STRINGS else a


def trigrams(strings: Iterable[str]) -> Condition:
    """The condition that one of the strings occurs, in lower case."""
    return weakest(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def spellings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case; None if there are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN:
        if all(k in (op.LITERAL, op.RANGE) for k, _ in value):
            chars = {chr(c).lower() for k, v in value for c in ([v] if k is op.LITERAL else range(v[0], min(v[1], v[0] + 99) + 1))}
            return chars if len(chars) <= 8 else None
    elif kind is op.SUBPATTERN:
        return joined(value[-1])
    elif kind is op.BRANCH:
        options = [joined(part) for part in value[1]]
        return None if None in options else set().union(*options)
    elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 8:
        counts = [joined([*value[2]] * n) for n in range(value[0], value[1] + 1)]
        return None if None in counts else set().union(*counts)
    return None


def joined(nodes: Iterable[tuple]) -> set[str] | None:
    """All strings that a sequence of parts matches; None if there are too many."""
    strings = {""}
    for node in nodes:
        more = spellings(node)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def demanded(nodes: Iterable[tuple]) -> Condition:
    """What must occur in a text, in lower case, for a sequence of parts to match."""
    found, strings = ALWAYS, {""}
    for node in nodes:
        more = spellings(node)
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        found, strings = both(found, trigrams(strings)), more or {""}
        kind, value = node
        if more is None and kind is op.SUBPATTERN:
            found = both(found, demanded(value[-1]))
        elif more is None and kind is op.BRANCH:
            found = both(found, weakest(t for part in value[1] for t in demanded(part)))
        elif more is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
            found = both(found, demanded(value[2]))
    return both(found, trigrams(strings))


def condition(pattern: str) -> Condition:
    """The trigrams that a text must contain for a pattern to match, in lower case; ``ALWAYS`` if there are none."""
    return demanded(regex_parser.parse(pattern))


def text_trigrams(text: Column, wanted: set[str]) -> Column:
    """Those of the wanted trigrams that a text contains, in lower case."""
    quote = lambda chars: "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in chars)
    # Grouped by their first character, so that most places are passed over after one look.
    groups = [f"{quote(first)}(?:{'|'.join(quote(g[1:]) for g in sorted(wanted) if g[0] == first)})" for first in sorted({g[0] for g in wanted})]
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"(?=({'|'.join(groups)}))"), F.lit(1)))


def build_index(grams: DataFrame, shards: int) -> DataFrame:
    """The inverted index of texts (text_key, grams): per shard, the list of texts of each trigram."""
    entries = grams.select("text_key", F.pmod("text_key", F.lit(shards)).alias("shard"), F.explode("grams").alias("gram"))
    lists = entries.groupBy("shard", "gram").agg(F.collect_set("text_key").alias("texts"))
    return lists.groupBy("shard").agg(F.map_from_entries(F.collect_list(F.struct("gram", "texts"))).alias("lists"))


def search_index(index: DataFrame, conditions: dict[str, Condition]) -> DataFrame:
    """(text_key, kinds): which rules' conditions each text meets.  Texts that meet none are left out."""
    texts = lambda gram: F.coalesce(F.col("lists")[gram], F.array().cast("array<long>"))
    every = lambda term: reduce(F.array_intersect, [texts(g) for g in sorted(term)])
    found = [F.struct(F.lit(kind).alias("kind"), reduce(F.array_union, [every(t) for t in sorted(terms, key=sorted)]).alias("texts"))
             for kind, terms in conditions.items()]
    hits = index.select(F.inline(F.array(*found))).select("kind", F.explode("texts").alias("text_key"))
    return hits.groupBy("text_key").agg(F.collect_set("kind").alias("kinds"))


def match_lengths(text: Column, rules: list[Rule], wanted: Column | None = None) -> Column:
    """For every rule with matches: its kind, and for each match the characters before it since the last one,
    the match's own length, and whether it counts."""
    found = []
    for rule in rules:
        pattern = F.lit(rule.pattern)
        part = lambda group: F.transform(F.regexp_extract_all(text, pattern, F.lit(group)), F.length)
        gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
        matches = F.arrays_zip(F.slice(gaps, 1, F.size(gaps) - 1).alias("gap"), part(0).alias("length"), part(rule.group).alias("value"))
        lengths = F.transform(matches, lambda m: F.struct(
            m["gap"].alias("gap"), m["length"].alias("length"), (m["value"] >= rule.min_chars).alias("counts")))
        hit = F.regexp_like(text, pattern)
        hit = hit if wanted is None else F.array_contains(wanted, rule.kind) & hit
        found.append(F.when(hit, F.struct(F.lit(rule.kind).alias("kind"), lengths.alias("matches"))))
    return F.filter(F.array(*found), lambda f: f.isNotNull())


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, text: str = "text", doc_id: str = "doc_id",
                 shard_texts: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of kind, start and stop in characters.

    For every rule, matches are taken from left to right without overlap, and
    those whose group is too short are dropped afterwards.  Spans of different
    rules may overlap.  They are sorted by start, then in the order of the
    rules.  Null and empty texts have no spans.  Equal texts are searched
    together, so ids may be null or repeat.
    """
    checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    conditions = {rule.kind: condition(rule.pattern) for rule in rules}
    indexed = {kind: terms for kind, terms in conditions.items() if terms != ALWAYS}
    wanted = {gram for terms in indexed.values() for term in terms for gram in term}
    keyed = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), F.xxhash64(body).alias("text_key"),
                        F.xxhash64(F.lit(1), body).alias("second_key"))
    everywhere = match_lengths(F.col("body"), [r for r in rules if r.kind not in indexed])
    grams = text_trigrams(F.col("body"), wanted) if wanted else F.array().cast("array<string>")
    scanned = keyed.select("doc_id", "text_key", "second_key", grams.alias("grams"), everywhere.alias("found")).checkpoint()

    found = scanned.select("text_key", "second_key", "found")
    if indexed:
        index = build_index(scanned.select("text_key", "grams"), 1 + scanned.count() // shard_texts)
        candidates = keyed.join(search_index(index, indexed), "text_key")
        found = found.unionByName(candidates.select("text_key", "second_key", match_lengths(
            F.col("body"), [r for r in rules if r.kind in indexed], F.col("kinds")).alias("found")))
    # Equal texts have equal matches, so one of them is enough.
    found = found.select("text_key", "second_key", F.explode("found").alias("f")).groupBy("text_key", "second_key", "f.kind").agg(
        F.first("f.matches").alias("matches"))
    matches = found.select("text_key", "second_key", "kind", F.posexplode("matches").alias("place", "m"))
    before = Window.partitionBy("text_key", "second_key", "kind").orderBy("place")
    stop = F.sum(F.col("m.gap") + F.col("m.length")).over(before).cast("int")
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    spans = (matches.withColumn("stop", stop).where("m.counts")
             .select("text_key", "second_key", F.struct((F.col("stop") - F.col("m.length")).alias("start"), order.alias("order"), "kind", "stop").alias("span"))
             .groupBy("text_key", "second_key").agg(F.sort_array(F.collect_list("span")).alias("spans"))
             .select("text_key", "second_key", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).alias("spans")))
    # A text may have any number of copies: their rows are dealt to several parts, and the spans go to each.
    spans = spans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rows = scanned.select("doc_id", "text_key", "second_key", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    return rows.join(spans, ["text_key", "second_key", "part"], "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))

r"""Find secrets in texts through a trigram inverted index.

From each rule's regular expression a Boolean trigram query is derived: the
literals that every match must contain, as an AND of ORs of trigram sets.
The index lists, for each trigram those queries name, the documents that hold
it (letters folded to lower case).  Intersecting the postings leaves a rule's
candidates, and only those are verified with its expression.  A rule without
a mandatory trigram, such as a run of hex digits, is verified everywhere.

Rules match leftmost and non-overlapping, each on its own; a match whose
checked group is too short is dropped and not retried.

Defined results for odd input: a null text is empty and has no spans, equal
texts have equal spans, an empty table gives an empty result, and columns
other than ``doc_id`` and ``text`` are ignored.  Null and repeated ids are
allowed: postings and matches belong to a key made of id and text.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.tables import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The rules whose spans are counted and digested on their own.
BASE_RULES = [
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
]
#: Formats with a fixed prefix that issuers publish.
ISSUED_RULES = [
    # The whole block, or all that follows where its end is missing.
    Rule("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[\s\S]*?(?:-----END [A-Z ]{0,40}PRIVATE KEY-----|\Z)"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_host", r"xox[abeprs]-[A-Za-z0-9-]{10,}"),
]
RULES = BASE_RULES + ISSUED_RULES

#: More literal alternatives than this are not worth an OR.
MOST_ALTERNATIVES = 64

Query = list[set[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """AND over clauses, OR within a clause, AND over an alternative's
    trigrams; empty if nothing is mandatory."""
    clauses: Query = []
    _literals(regex_parser.parse(pattern), clauses)
    return clauses


def _literals(items, clauses: Query) -> set[str] | None:
    """All strings that ``items`` match, if few; else None, with a clause for
    each mandatory stretch added."""
    run, whole = {""}, True
    for op, arg in items:
        texts = _strings(str(op), arg, clauses)
        if texts is not None and len(run) * len(texts) <= MOST_ALTERNATIVES:
            run = {a + b for a, b in product(run, texts)}
        else:
            _require(run, clauses)
            run, whole = texts or {""}, False
    if whole:
        return run
    _require(run, clauses)
    return None


def _strings(op: str, arg, clauses: Query) -> set[str] | None:
    if op == "LITERAL":
        return {chr(arg).lower()}
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in arg) and len(arg) <= 8:
        return {chr(code).lower() for _, code in arg}
    if op == "SUBPATTERN":
        return _literals(arg[-1], clauses)
    if op == "BRANCH":
        each = [_literals(branch, []) for branch in arg[1]]
        return None if None in each else set().union(*each)
    if op == "MAX_REPEAT" and arg[:2] == (0, 1):
        once = _literals(arg[2], [])
        return None if once is None else {"", *once}
    return None


def _require(texts: set[str], clauses: Query) -> None:
    grams = {frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts}
    if frozenset() not in grams:
        clauses.append({g for g in grams if not any(other < g for other in grams)})


def text_key(seed: int = 0) -> Column:
    """Equal for rows with the same id and text, and never null."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, text_key) for the given lower-case trigrams."""
    folded = docs.select(text_key().alias("text_key"), F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), F.lit(g)) for g in trigrams]))
    return folded.select("text_key", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents that satisfy at least one query: text_key, kinds.  A document's
    postings are at most the trigrams that the queries name."""
    held = index.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))

    def satisfied(query: Query) -> Column:
        result = F.lit(True)
        for clause in query:
            either = F.lit(False)
            for grams in clause:
                needed = F.array(*[F.lit(g) for g in sorted(grams)])
                either = either | (F.size(F.array_except(needed, "held")) == 0)
            result = result & either
        return result

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("text_key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def with_candidates(docs: DataFrame, rules: list[Rule]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with a column of candidate kinds, and for each rule the text
    to verify: null where the index rules a match out."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({g for q in queries.values() for clause in q for grams in clause for g in grams})
    found = candidates(trigram_index(docs, wanted), queries) if queries else None
    if found is None:
        return docs, {r.kind: F.col("text") for r in rules}
    longer = "_" * max(map(len, docs.columns))  # clashes with no column of docs
    key, kinds = f"key{longer}", f"kinds{longer}"
    found = found.select(F.col("text_key").alias(key), F.col("kinds").alias(kinds))
    joined = docs.join(found, text_key() == F.col(key), "left")
    text = {r.kind: F.when(F.array_contains(kinds, r.kind), F.col("text")) if r.kind in queries
            else F.col("text") for r in rules}
    return joined, text


def _matches(text: Column, rule: Rule) -> Column:
    """(gap before it, length, passes) of each match; the gaps are the texts
    between matches, so running sums give positions."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m) >= rule.least)
        .alias("passes"))


def _rows(rule: int, matches: Column) -> Column:
    rows = F.transform(F.filter(matches, lambda m: m["size"].isNotNull()), lambda m, i: F.struct(
        F.lit(rule).alias("rule"), i.alias("nth"), m["gap"].alias("gap"), m["size"].alias("size"),
        m["passes"].alias("passes")))
    return F.coalesce(rows, F.array().cast("array<struct<rule:int,nth:int,gap:int,size:int,passes:boolean>>"))


def secret_spans(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, place of
    the rule, end, kind) in order; code points, end exclusive.

    Rows with the same id and text have the same matches, which are placed
    once and given to each of these rows.
    """
    joined, text = with_candidates(docs.select("doc_id", "text"), rules)
    rows = F.concat(*[_rows(k, _matches(text[r.kind], r)) for k, r in enumerate(rules)])
    document = ["doc_id", "key", "key2"]
    matches = joined.select("doc_id", text_key(1).alias("key"), text_key(2).alias("key2"), F.explode_outer(rows).alias("m")) \
        .select(*document, "m.*").repartition(*document)
    matches = matches.groupBy(*matches.columns).agg(F.count(F.lit(1)).alias("copies"))
    so_far = Window.partitionBy(*document, "rule").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    kind = F.element_at(F.array(*[F.lit(r.kind) for r in rules]), F.col("rule") + 1)
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rule", "end", kind.alias("kind"))
    found = placed.groupBy(*document).agg(F.sort_array(F.collect_list(F.when(F.col("passes"), span))).alias("spans"),
                                          F.max("copies").alias("copies"))
    return found.select("doc_id", "spans", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document the counts and a digest of the base rules' spans, and all
    spans as ``kind:start:end``."""
    found = secret_spans(docs, RULES)
    base = F.filter("spans", lambda s: s["rule"] < len(BASE_RULES))
    counts = [F.size(F.filter(F.col("spans.kind"), lambda kind: kind == r.kind)).cast("long").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, rules: list[Rule] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and
    ``n_chars`` brought up to date; all documents stay."""
    joined, text = with_candidates(docs, rules)
    columns = docs.columns
    current = joined
    for rule in rules:
        # Parts between matches and the matches themselves, joined again.
        verify = text[rule.kind]
        parts = F.zip_with(
            F.split(verify, rule.pattern, -1),
            F.arrays_zip(F.regexp_extract_all(verify, F.lit(rule.pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(verify, F.lit(rule.pattern), F.lit(rule.group)).alias("value")),
            lambda gap, m: F.concat(gap, F.when(F.length(m["value"]) >= rule.least, F.lit(mark))
                                    .otherwise(F.coalesce(m["hit"], F.lit("")))))
        current = current.withColumn("text", F.coalesce(F.array_join(parts, ""), F.col("text")))
    if "n_chars" in columns:
        current = current.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return current.select(*columns)


def run_scan_secrets(spark: SparkSession, source: str) -> DataFrame:
    return scan_secrets(read_table(spark, source, "documents"))

"""Parsing raw text: web-server log lines, code books, labels and titles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import from_epoch_s

# Common Log Format: host, identity, user, [time], "method path [protocol]",
# status, size; anything after the size (referrer, agent) is ignored.
ACCESS_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)'
)

ACCESS_LOG_COLUMNS = ["host", "client_identd", "user_id", "ts", "method", "endpoint", "protocol",
                      "response_code", "content_size"]


def parse_access_log(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split Common Log Format lines into typed fields.

    Adds ``is_valid``; invalid lines, among them those with an impossible date
    or a size beyond 64 bits, keep NULL fields.  The written local
    time is converted to UTC by its offset without the session time zone.
    A size of ``-`` becomes 0.
    """
    v = F.col(column)
    # One match a line puts each field on a line of its own; no field holds a
    # line break.  A line that doesn't match stays as it is.
    fields = F.regexp_replace(v, f"(?s){ACCESS_LOG_PATTERN}.*", "\n".join(f"${i}" for i in range(1, 13)))
    parts = F.when(fields != v, F.split(fields, "\n"))
    part = lambda i: F.get("__parts", F.lit(i - 1))
    # Read with its offset, a date gives an instant whatever the session's
    # zone; a date that doesn't exist gives NULL.
    written = F.try_to_timestamp(F.concat(part(4), F.lit(" "), part(5), part(6), part(7)), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    size = F.when(part(12) == "-", F.lit("0")).otherwise(part(12)).try_cast("bigint")
    read = lines.select(v.alias("line"), parts.alias("__parts")) \
        .select("line", "__parts", written.alias("__written"), size.alias("__size"))
    valid = F.col("__written").isNotNull() & F.col("__size").isNotNull()

    def g(i: int) -> Column:
        return F.when(valid, part(i))

    return read.select(
        "line",
        valid.alias("is_valid"),
        g(1).alias("host"), g(2).alias("client_identd"), g(3).alias("user_id"),
        F.when(valid, from_epoch_s(F.unix_seconds("__written"))).alias("ts"),
        g(8).alias("method"), g(9).alias("endpoint"),
        F.when(valid & (g(10) != ""), g(10)).alias("protocol"),
        g(11).cast("int").alias("response_code"),
        F.when(valid, F.col("__size")).alias("content_size"),
    )


def word_count(df: DataFrame, column: str, pattern: str = " ") -> DataFrame:
    """Occurrences of each token of ``column`` split on ``pattern``; case,
    punctuation and empty tokens are kept.  The count is a partial
    aggregate, so frequent words are summed on the map side."""
    tokens = df.where(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), pattern, -1)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Words that titles often capitalize without naming anything, by tag.  Words
# that are common names too (Will, May) are left out.
FUNCTION_WORDS = {
    "WRB": ("how", "when", "where", "why"),
    "WP": ("what", "which", "who", "whom", "whose"),
    "DT": ("a", "all", "an", "any", "every", "no", "some", "that", "the", "these", "this", "those"),
    "PRP": ("he", "her", "his", "i", "it", "its", "me", "my", "our", "she", "their", "they", "us", "we", "you", "your"),
    "IN": ("about", "after", "at", "before", "by", "for", "from", "if", "in", "into", "of", "on", "since", "to", "with"),
    "CC": ("and", "but", "nor", "or", "so", "yet"),
    "VB": ("am", "are", "ask", "be", "can", "could", "did", "do", "does", "has", "have", "is", "let", "should", "was",
           "were", "would"),
}

# Abbreviations of whole phrases that forum titles open with.
PHRASE_ABBREVIATIONS = ("AMA", "DAE", "ELI5", "FYI", "IMHO", "IMO", "LPT", "PSA", "TIFU", "TIL", "TLDR", "WIP")


def _without_edges(word: Column) -> Column:
    """A token without the punctuation around it; initials such as ``U.S.``
    and tokens of nothing but punctuation stay as they are."""
    bare = F.regexp_replace(word, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    return F.when(word.rlike(r"^(\p{L}\.){2,}$") | (bare == ""), word).otherwise(bare)


def _tag_by_shape(word: Column) -> Column:
    tag = F.when(word.isin(*PHRASE_ABBREVIATIONS), "UH")
    for name, words in FUNCTION_WORDS.items():
        tag = tag.when(word.isin(*words, *(w.capitalize() for w in words)), name)
    return (tag.when(word.rlike(r"^\p{Lu}[\p{L}'\-]*s$") & (F.length(word) > 3), "NNPS")
            .when(word.rlike(r"^\p{Lu}[\p{L}'\-.]*$"), "NNP")
            .when(word.rlike(r"^[\d.,]+$"), "CD")
            .when(word.rlike(r"^\p{L}"), "NN")
            .otherwise("SYM"))


def tag_tokens(df: DataFrame, id_column: str, column: str, lexicon: DataFrame | None = None) -> DataFrame:
    """Add ``pos``: an array of (position, word, tag) for the whitespace
    tokens of ``column``, without the punctuation around them.

    Function words and phrase abbreviations have their own tags.  Other words
    are tagged by shape: capitalized words ``NNP`` (``NNPS`` when they end in
    a plural 's'), numbers ``CD``, other words ``NN``, punctuation ``SYM``.
    All of this happens within the row.  A ``lexicon`` (columns ``word``,
    ``tag``) overrides the tag of the lower-cased words that it knows; its
    size grows with the vocabulary, so the join strategy is left to Spark.
    """
    words = F.transform(F.filter(F.split(F.col(column), r"\s+"), lambda w: w != ""), _without_edges)
    tagged = df.withColumn("pos", F.transform(words, lambda w, i: F.struct(
        i.alias("position"), w.alias("word"), _tag_by_shape(w).alias("tag"))))
    if lexicon is None:
        return tagged
    lex = lexicon.select(F.lower("word").alias("__w"), F.col("tag").alias("__tag")).dropDuplicates(["__w"])
    tokens = tagged.select(id_column, F.explode("pos").alias("t")).join(lex, F.lower("t.word") == F.col("__w"), "left")
    token = F.struct("t.position", "t.word", F.coalesce("__tag", "t.tag").alias("tag"))
    return df.join(tokens.groupBy(id_column).agg(F.sort_array(F.collect_list(token)).alias("pos")), id_column, "left")


def proper_noun_counts(annotated: DataFrame) -> DataFrame:
    """Occurrences of each word tagged NNP or NNPS."""
    words = annotated.select(F.explode("pos").alias("t")).where(F.col("t.tag").isin("NNP", "NNPS"))
    return words.groupBy(F.col("t.word").alias("word")).agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------------- code books

def _strip_code_text(c: Column) -> Column:
    """Trim spaces and tabs, drop one trailing ';', trim, drop one pair of
    enclosing single quotes, trim."""
    t = F.trim(c, F.lit(" \t"))
    t = F.trim(F.regexp_replace(t, ";$", ""), F.lit(" \t"))
    t = F.regexp_replace(t, "(?s)^'(.*)'$", "$1")
    return F.trim(t, F.lit(" \t"))


def code_book_lines(lines: DataFrame, number: str = "line_no", text: str = "line") -> DataFrame:
    """Number the sections of a code book held one line per row.

    Sections are separated by empty lines and counted from 0.  The line
    numbers of the empty lines (one per section break) are gathered into one
    small array (a scalar subquery, computed once and read by every task),
    and each line's section is the number of breaks above it -- no window
    over the whole book is needed.
    """
    blank = F.trim(F.col(text), F.lit(" \t")) == ""
    breaks = lines.where(blank).agg(F.sort_array(F.collect_list(number)).alias("__breaks"))
    numbered = lines.withColumn("__breaks", breaks.scalar())
    section = F.size(F.filter(F.col("__breaks"), lambda b: b < F.col(number)))
    return numbered.where(~blank).select(number, text, section.alias("section"))


def parse_code_book(lines: DataFrame, sections: Mapping[int, str], number: str = "line_no",
                    text: str = "line") -> DataFrame:
    """Code tables from a code book: one row (section, code, code_int, label)
    per line containing '=' in one of ``sections`` (section number -> name).

    Code and label are the text before and after the first '='; later '='
    signs and apostrophes inside a label are kept.
    """
    numbered = code_book_lines(lines, number, text)
    names = F.create_map(*[x for k, v in sections.items() for x in (F.lit(k), F.lit(v))])
    code_lines = numbered.where(F.col("section").isin(*sections.keys()) & F.col(text).contains("="))
    code = _strip_code_text(F.substring_index(F.col(text), "=", 1))
    label = _strip_code_text(F.expr(f"substring({text}, instr({text}, '=') + 1)"))
    return code_lines.select(
        names[F.col("section")].alias("section"), code.alias("code"),
        code.try_cast("int").alias("code_int"), label.alias("label"),
    )


def split_place(df: DataFrame, column: str, state_codes: DataFrame, fixes: Mapping[str, str] | None = None,
                code_column: str = "code") -> DataFrame:
    """Split ``PLACE, SUFFIX`` labels into place, state and country.

    Exact-value ``fixes`` apply first.  Without a comma the label is the
    place.  Otherwise it splits at the last comma; a suffix that is a state
    code, alone or followed by a non-letter, gives that state and ``US``,
    any other suffix is the country.

    The prefix test is run as an equi-join: each distinct suffix yields its
    prefixes up to the longest code's length that are followed by a
    non-letter or the end, and those are joined to the codes on equality.
    A suffix yields at most that many candidates, so no pairs of labels and
    codes are ever formed.
    """
    label = F.col(column)
    for old, new in (fixes or {}).items():
        label = F.when(label == old, F.lit(new)).otherwise(label)
    base = df.withColumn("__label", label)
    has_comma = F.col("__label").contains(",")
    place = F.when(has_comma, F.trim(F.expr("substring(__label, 1, length(__label) - length(substring_index(__label, ',', -1)) - 1)"))) \
        .otherwise(F.col("__label"))
    suffix = F.when(has_comma, F.trim(F.substring_index(F.col("__label"), ",", -1)))
    base = base.withColumn("__place", place).withColumn("__suffix", suffix)
    codes = state_codes.select(F.col(code_column).alias("__state")).where(F.col("__state") != "").distinct()
    longest = codes.agg(F.coalesce(F.max(F.length("__state")), F.lit(0)).alias("n")).scalar()
    suffixes = (base.where(F.col("__suffix").isNotNull() & (F.length("__suffix") > 0)).select("__suffix")
                .distinct().withColumn("__longest", longest))
    lengths = F.sequence(F.lit(1), F.least(F.length("__suffix"), F.col("__longest")))
    candidates = suffixes.where(F.col("__longest") > 0).select(
        "__suffix", F.explode(F.filter(
            F.transform(lengths, lambda i: F.substring(F.col("__suffix"), 1, i)),
            lambda pre: (F.length(pre) == F.length("__suffix"))
            | ~F.substring(F.col("__suffix"), F.length(pre) + 1, 1).rlike(r"^\p{L}"),
        )).alias("__state"))
    # Distinct letter codes cannot both match one suffix (the shorter one
    # would be followed by a letter); codes of other shapes can.
    matches = candidates.join(codes, "__state")
    out = base.join(matches, "__suffix", "left")
    return out.select(
        *[c for c in df.columns],
        F.col("__place").alias("place"),
        F.col("__state").alias("state"),
        F.when(F.col("__state").isNotNull(), F.lit("US")).otherwise(F.col("__suffix")).alias("country"),
    )

"""Detects credentials with regex patterns and randomness tests, using only built-in Spark functions.

Regex patterns detect secrets with a known format. To detect the rest, each long token is assigned
the smallest encoding that could have produced it, then tested against the null hypothesis that its
symbols are uniform and independent. Three tests are used: chi-squared over the alphabet, runs above
and below the alphabet's midpoint, and lag-one serial correlation. Tokens that test as non-random,
such as names, paths and counters, are filtered out; the rest are reported. A token that matches no
encoding, such as a prefixed key, is split on its separators and its parts are tested instead.

Rejection thresholds come from the Benjamini-Hochberg procedure over the whole corpus, stratified by
encoding and log2 length bucket. The tests have more power on long tokens, so pooling all lengths
would loosen the threshold for short ones.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    exp,
    first,
    floor,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pi,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from maitre.llm.documents import (
    ID_ONLY,
    pack_columns,
    repartition_small_input,
    unpack_columns,
)
from maitre.runtime.scratch import materialize


class Pattern(NamedTuple):
    """A detection rule. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


class Encoding(NamedTuple):
    """An alphabet ordered by symbol value, and the character classes a token must all contain."""

    name: str
    alphabet: str
    required: Sequence[str]


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Pattern("access", "AKIA[A-Z0-9]{14,}"),
    Pattern("hex", "[0-9a-f]{16,}"),
)

# Ordered by increasing alphabet size. The required classes exclude plain words and numbers.
_BASE62 = ascii_uppercase + ascii_lowercase + digits
ENCODINGS = (
    Encoding("hex", digits + "abcdef", ["[0-9]", "[a-f]"]),
    Encoding("upper_hex", digits + "ABCDEF", ["[0-9]", "[A-F]"]),
    Encoding("base32", ascii_uppercase + "234567", ["[2-7]", "[A-Z]"]),
    Encoding("base36", digits + ascii_lowercase, ["[0-9]", "[a-z]"]),
    Encoding("upper_base36", digits + ascii_uppercase, ["[0-9]", "[A-Z]"]),
    Encoding("base62", _BASE62, ["[a-z]", "[A-Z]"]),
    Encoding("base64", _BASE62 + "+/", ["[a-z]", "[A-Z]"]),
    Encoding("base64url", _BASE62 + "-_", ["[a-z]", "[A-Z]"]),
)

RANDOM = "random"

_SEPARATOR = "[+/_-]"

# P-values are rounded up to one of 300 levels, ten per decade, so a histogram can rank them.
_LEVELS_PER_DECADE = 10
_SMALLEST_P = 1e-30


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[Pattern] = PATTERNS,
    min_token_length: int = 12,
    false_discovery_rate: float = 0.05,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``, ``encoding``, ``p_value``) structs.

    Each pattern contributes its full leftmost non-overlapping matches. Tokens that pass the
    randomness tests and are not contained in a pattern match have the kind ``random``; only these
    have an encoding and a p-value. The expected fraction of filtered-out tokens that are actually
    random is at most ``false_discovery_rate``. Offsets are zero-based, end-exclusive and measured
    in code points. Secrets are sorted by start, then by pattern order. Secret values are never
    returned or written to scratch space.

    Null or empty text has no secrets. Every row gets a result, even if its id is null or
    duplicated. Duplicate tokens count once towards the thresholds.
    """
    char_class = "[A-Za-z0-9+/_-]"
    # Require a digit or uppercase letter after the first character to exclude ordinary words.
    token_regex = f"(?<!{char_class})(?={char_class}{{{min_token_length}}}).[a-z+/_-]*+[A-Z0-9]{char_class}*+"
    all_patterns = [*patterns, Pattern(RANDOM, token_regex)]
    candidates = _split_unclassified_tokens(
        _matches(repartition_small_input(pack_columns(docs, keep)), all_patterns),
        min_token_length,
    )
    matches = materialize(_score_token_randomness(candidates))
    thresholds = broadcast(_compute_fdr_thresholds(matches, false_discovery_rate))

    pattern_window = Window.partitionBy("row", "rank").orderBy("ordinal", "part")
    doc_window = Window.partitionBy("row").orderBy("start", "rank")
    is_pattern_match = (col("kind") != RANDOM) & col("long_enough")
    is_random = col("level") < coalesce("dismissed_from", col("level") + 1)
    is_uncovered = col("end") > zeroifnull(
        F.max(when(is_pattern_match, col("end"))).over(doc_window)
    )
    secret = struct("kind", "start", "end", "encoding", "p_value").alias("secret")
    findings = collect_list(when(col("reported"), struct("start", "rank", secret)))
    return unpack_columns(
        matches.join(thresholds, ["encoding", "length_class"], "left")
        .repartition("row")
        .withColumn("end", F.sum(col("gap") + col("length")).over(pattern_window))
        .withColumn("start", col("end") - col("length"))
        .withColumn("reported", is_pattern_match | (is_random & is_uncovered))
        .groupBy("row")
        .agg(
            first("kept").alias("kept"), sort_array(findings)["secret"].alias("secrets")
        )
        .drop("row")
    )


def with_randomness(tokens: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding`` and combined ``p_value``; null if no encoding matches."""
    alphabet = coalesce(
        *(when(col("encoding") == e.name, e.alphabet) for e in ENCODINGS)
    )
    # Symbol values are centred on the midpoint of the alphabet, whose size is always even.
    centred_values = (
        "transform(split(token, ''), symbol -> instr(alphabet, symbol) - (k + 1) / 2D)"
    )
    sum_squared_counts = """aggregate(
        array_distinct(split(token, '')), 0D,
        (total, symbol) -> total + pow(n - length(replace(token, symbol)), 2)
    )"""
    lag_products = "zip_with(slice(x, 1, n - 1), slice(x, 2, n - 1), (left, right) -> left * right)"
    features = (
        tokens.withColumn("encoding", _smallest_encoding())
        .withColumn("alphabet", alphabet)
        .withColumns({"n": length("token"), "k": length("alphabet")})
        .withColumn("x", F.expr(f"IF(k IS NULL, NULL, {centred_values})"))
        .withColumn("products", F.expr(lag_products))
    )
    # Express each test as a z-score; chi-squared uses the Wilson-Hilferty transformation.
    variance = "2 * (1 - 1 / n) / (9 * (k - 1))"
    z_scores = {
        "uniformity": f"(cbrt((k * {sum_squared_counts} / n - n) / (k - 1)) - 1 + {variance}) / sqrt({variance})",
        "runs": "(2 * size(filter(products, it -> it < 0)) - (n - 1)) / sqrt(n - 1)",
        "serial": "aggregate(products, 0D, (a, b) -> a + b) * 12 / (k * k - 1) / sqrt(n - 1)",
    }
    min_p_value = least(
        _upper_tail(col("uniformity")),
        2 * _upper_tail(F.abs("runs")),
        2 * _upper_tail(F.abs("serial")),
    )
    bonferroni = when(
        col("k").isNotNull(), least(len(z_scores) * min_p_value, lit(1.0))
    )
    scored = features.withColumns(
        {name: F.expr(expr) for name, expr in z_scores.items()}
    )
    return scored.select(*tokens.columns, "encoding", bonferroni.alias("p_value"))


def _smallest_encoding() -> Column:
    return coalesce(*(when(_matches_encoding(e), lit(e.name)) for e in ENCODINGS))


def _matches_encoding(encoding: Encoding) -> Column:
    lookaheads = "".join(f"(?=.*{char_class})" for char_class in encoding.required)
    symbols = encoding.alphabet.replace("-", r"\-")
    return col("token").rlike(f"^(?=[{symbols}]++$){lookaheads}")


def _upper_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to 0.3% relative error (Börjesson and Sundberg)."""
    abs_z = F.abs(z_score)
    density = exp(-abs_z * abs_z / 2) / sqrt(2 * pi())
    tail = density / (0.661 * abs_z + 0.339 * sqrt(abs_z * abs_z + 5.51))
    return when(z_score < 0, 1 - tail).otherwise(tail)


def _matches(docs: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return one row per match, with the ``gap`` since the previous match of the same pattern.

    A document with no matches yields one row with null match fields.
    """

    def build_match_array(rank: int, pattern: Pattern) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            value = match
            if pattern.group:
                value = regexp_extract(match, pattern.regex, pattern.group)
            return struct(
                lit(rank).alias("rank"),
                lit(pattern.kind).alias("kind"),
                length(gap).alias("gap"),
                length(match).alias("length"),
                (length(value) >= pattern.min_length).alias("long_enough"),
                when(lit(pattern.kind == RANDOM), match).alias("token"),
            )

        matches = col(f"found_{rank}")
        gaps = F.slice(split("text", pattern.regex), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, gaps, build_match_struct)
        ).otherwise(array())

    match_columns = {
        f"found_{rank}": regexp_extract_all("text", lit(pattern.regex), 0)
        for rank, pattern in enumerate(patterns)
    }
    all_matches = concat(
        *(build_match_array(rank, pattern) for rank, pattern in enumerate(patterns))
    )
    return (
        docs.withColumns({"row": monotonically_increasing_id(), **match_columns})
        .select("row", "kept", posexplode_outer(all_matches).alias("ordinal", "match"))
        .select("row", "kept", "ordinal", "match.*")
    )


def _split_unclassified_tokens(matches: DataFrame, min_length: int) -> DataFrame:
    """Split each token that matches no encoding on its separators, into rows indexed by ``part``.

    Parts too short to test keep their rows, because offsets are cumulative sums of gaps and
    lengths. If every part is too short, the token stays one span and is tested without separators.
    """
    skip_split = isnull("token") | isnotnull(_smallest_encoding())
    should_split = ~col("fits") & col("token").rlike(f"[A-Za-z0-9]{{{min_length}}}")
    pieces = when(should_split, split("token", _SEPARATOR)).otherwise(array("token"))
    piece = col("piece")
    symbols = when(col("fits"), piece).otherwise(regexp_replace(piece, _SEPARATOR, ""))
    updated_columns = {
        "gap": when(col("part") == 0, col("gap")).otherwise(1),
        "length": coalesce(length(piece), "length"),
        "token": when(length(symbols) >= min_length, symbols),
    }
    return (
        matches.withColumn("fits", skip_split)
        .select("*", posexplode(pieces).alias("part", "piece"))
        .withColumns(updated_columns)
        .drop("fits", "piece")
    )


def _score_token_randomness(matches: DataFrame) -> DataFrame:
    level = floor(-_LEVELS_PER_DECADE * log10(col("p_value") + _SMALLEST_P))
    derived_columns = {
        "level": level,
        "length_class": floor(log2(length("token"))),
        "token_hash": xxhash64("token"),
    }
    return with_randomness(matches).withColumns(derived_columns).drop("token")


def _compute_fdr_thresholds(matches: DataFrame, fdr: float) -> DataFrame:
    """Return the lowest level rejected as non-random, if any, per encoding and length bucket."""
    stratum_keys = ["encoding", "length_class"]
    histogram = (
        matches.filter("level IS NOT NULL")
        .groupBy(*stratum_keys, "level")
        .agg(count_distinct("token_hash").alias("tokens"))
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    rank = F.sum("tokens").over(stratum_window.orderBy(desc("level")))
    return (
        histogram.withColumn("bound", fdr * rank / F.sum("tokens").over(stratum_window))
        .filter(F.pow(10.0, -col("level") / _LEVELS_PER_DECADE) <= col("bound"))
        .groupBy(*stratum_keys)
        .agg(F.min("level").alias("dismissed_from"))
    )

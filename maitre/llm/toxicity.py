"""Scores toxicity from exact and fuzzy lexicon hits and the context around each hit.

The lexicon is seeded with common insults and extended with the words and stems that distinguish
documents labelled toxic, in any language. A hit is weighted down if it is quoted or in reported
speech, and up if it addresses the reader. Logistic regression maps the total weight and the text
length to a score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    count,
    desc,
    exp,
    expr,
    inline,
    lit,
    log1p,
    regexp_extract,
    row_number,
    transform,
    when,
    xxhash64,
)

from maitre.llm.arrays import to_struct_list_array
from maitre.llm.bloom import BloomFilter
from maitre.llm.documents import ID_ONLY, pack_columns, sample_per_label, unpack_columns
from maitre.llm.lexicon import Lexicon, Term
from maitre.llm.tasks import Columns, explode_texts, map_texts
from maitre.llm.words import LETTERS_AND_DIGITS, Words
from maitre.operators.joins import skew_join
from maitre.runtime.scratch import materialize

# Common English insults, included in the lexicon even if absent from the labelled data.
INSULTS = """
    asshole bastard bitch cretin degenerate dimwit dumbass fuckwit halfwit idiot imbecile jackass
    loser lowlife moron nitwit scum scumbag shithead stupid wanker
""".split()

# Words that introduce reported speech, and words that address the reader, in four languages.
REPORTING_WORDS = """
    said says wrote writes called quoted quotes word term slur
    sagte schrieb nannte wort écrit traité mot terme dijo escribió llamó palabra
""".split()
ADDRESSING_WORDS = "you your yourself bist dich dein toi vous eres usted".split()

MISSPELLED_WEIGHT = 0.75
QUOTED_WEIGHT = 0.2
REPORTED_WEIGHT = 0.5
ADDRESSED_WEIGHT = 2.0

# Prior for the regression: the intercept and coefficients of ln(1 + evidence) and ln(1 + words).
_PRIOR_CURVE = (-2.0, 5.0, -0.3)
# Assumed fraction of incorrect labels, so that a few of them cannot flatten the fitted curve.
_LABEL_NOISE = 0.005

_STEM_LENGTHS = range(3, 11)
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a term to be selected.
_MIN_RATE_RATIO, _MIN_LOG_LIKELIHOOD = 15, 9.0
_VOTES_PER_DOCUMENT, _MIN_VOTES = 5, 2
_WORDS_PER_BATCH = 8_192


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of false fuzzy matches (``ordinary_words``) and the coefficients."""

    lexicon: Lexicon
    ordinary_words: Sequence[str] = ()
    curve: Sequence[float] = _PRIOR_CURVE
    context_words: int = 6


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    insults: Sequence[str] = INSULTS,
    documents_per_class: int = 6_000,
    max_terms: int = 5_000,
    max_ordinary_words: int = 100_000,
    max_edits: int = 1,
) -> ToxicityModel:
    """Train a model on a sample of about ``documents_per_class`` documents from each class.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). ``max_terms`` and
    ``max_ordinary_words`` limit the size of the model, which is sent to every task. Rows with a
    null id, label or text are ignored, and duplicates count once. With no labels, the model uses
    only ``insults`` and the prior coefficients.
    """
    labels = labels.filter("toxic IN (0, 1)").select("doc_id", "toxic")
    labels = materialize(
        sample_per_label(labels, "toxic", documents_per_class).distinct()
    )
    key = xxhash64(col("doc_id").cast("string"))
    texts = BloomFilter(labels, key).passed(docs.select("doc_id", "text"), key)
    sample = (
        skew_join(texts, labels, "doc_id", "inner").select("text", "toxic").distinct()
    )
    sample = materialize(sample.withColumn("document", xxhash64("text")))
    terms = [*map(Term, insults), *_learn_terms(sample, max_terms)]
    model = ToxicityModel(Lexicon(terms, max_edits))

    allowlist = (
        _find_hits(sample, model)
        .select("toxic", inline("hits"))
        .filter("edits > 0")
        .groupBy("word")
        .agg(count("*").alias("uses"), F.min("toxic").alias("always_toxic"))
        .filter("always_toxic = 0")
        .orderBy(desc("uses"), "word")
        .limit(max_ordinary_words)
    )
    model = replace(model, ordinary_words=[row.word for row in allowlist.collect()])
    return replace(
        model, curve=_fit_logistic_regression(_weight_hits(_find_hits(sample, model)))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ID_ONLY
) -> DataFrame:
    """Add ``n_words``, ``hits``, ``evidence`` (the sum of hit weights) and ``score`` to each row.

    Each hit has the ``word``, the matched ``term``, their edit distance ``edits``, the ``start``
    offset in code points and a context-dependent ``weight``. The score is between 0 and 1. Null or
    empty text has no hits and scores 0. Only the text is read, so ids may be null or duplicated.
    Ties between equally close terms are broken alphabetically.
    """
    intercept, evidence_coef, length_coef = model.curve
    logit = (
        intercept + evidence_coef * log1p("evidence") + length_coef * log1p("n_words")
    )
    score = when(col("n_words") > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
    return unpack_columns(
        _weight_hits(_find_hits(pack_columns(docs, keep), model)).withColumn(
            "score", score
        )
    )


def _find_hits(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``hits``, with context ``before`` and ``after`` each."""
    term_texts = pa.array([term.text for term in model.lexicon.terms], pa.string())
    allowlist = pa.array(model.ordinary_words, pa.string())

    def match_batch(texts: pa.Array) -> Columns:
        words = Words(pc.ascii_lower(texts), LETTERS_AND_DIGITS)
        vocabulary, codes = words.vocabulary()
        vocabulary = pc.utf8_lower(vocabulary)
        term_indices, edits = np.full((2, len(vocabulary)), -1)
        for batch_start in range(0, len(vocabulary), _WORDS_PER_BATCH):
            matches = model.lexicon.match(
                vocabulary[batch_start : batch_start + _WORDS_PER_BATCH]
            )
            (
                term_indices[batch_start + matches.words],
                edits[batch_start + matches.words],
            ) = matches[1:]
        term_indices[pc.is_in(vocabulary, allowlist).to_numpy(zero_copy_only=False)] = (
            -1
        )

        hits = np.flatnonzero((term_indices >= 0)[codes])
        row_indices = words.text_of(hits)
        # Extend the context window up to the next word on each side to include edge punctuation.
        prev_word = hits - model.context_words - 1
        next_word = hits + model.context_words + 1
        left = np.where(prev_word >= 0, words.ends.take(prev_word, mode="clip"), 0)
        right = np.where(
            next_word < len(words),
            words.starts.take(next_word, mode="clip"),
            len(words.data),
        )
        fields = {
            "word": vocabulary.take(codes[hits]),
            "term": term_texts.take(term_indices[codes[hits]]),
            "edits": edits[codes[hits]],
            "start": words.char_offsets(words.starts[hits], row_indices),
            "before": words.excerpts(
                np.maximum(left, words.offsets[row_indices]), words.starts[hits]
            ),
            "after": words.excerpts(
                words.ends[hits], np.minimum(right, words.offsets[row_indices + 1])
            ),
        }
        return {
            "n_words": words.counts,
            "hits": to_struct_list_array(fields, row_indices, len(texts)),
        }

    hit_schema = "word: string, term: string, edits: int, start: bigint, before: string, after: string"
    return map_texts(
        df, match_batch, f"n_words bigint, hits array<struct<{hit_schema}>>"
    )


def _weight_hits(df: DataFrame) -> DataFrame:
    """Replace each hit's context with its ``weight``, and add the total weight as ``evidence``."""

    def contains_any_word(text: Column, words: Sequence[str]) -> Column:
        return text.rlike(rf"(?iU)\b({'|'.join(words)})\b")

    def add_weight(hit: Column) -> Column:
        has_open_quote = hit.before.rlike(r'((^|[\s(:])"|[“„«])[^"“”„«»\n]*+\z')
        is_quoted = (has_open_quote & hit.after.rlike(r'^.*["“”»]')) | hit.before.rlike(
            r"(^|\n)>.*\z"
        )
        sentence_before = regexp_extract(hit.before, r"(?:^|[.!?\n])([^.!?\n]*+)\z", 1)
        is_reported = contains_any_word(sentence_before, REPORTING_WORDS)
        sentence_after = regexp_extract(hit.after, r"^[^.!?\n]*", 0)
        is_direct = ~is_quoted & ~is_reported
        addresses_reader = is_direct & contains_any_word(
            concat_ws(" ", sentence_before, sentence_after), ADDRESSING_WORDS
        )
        factors = [
            (hit.edits > 0, MISSPELLED_WEIGHT),
            (is_quoted, QUOTED_WEIGHT),
            (is_reported, REPORTED_WEIGHT),
            (addresses_reader, ADDRESSED_WEIGHT),
        ]
        weight = math.prod(
            when(condition, factor).otherwise(1.0) for condition, factor in factors
        )
        return hit.dropFields("before", "after").withField("weight", weight)

    total_weight = aggregate("hits", lit(0.0), lambda acc, hit: acc + hit.weight)
    return df.withColumn("hits", transform("hits", add_weight)).withColumn(
        "evidence", total_weight
    )


def _learn_terms(sample: DataFrame, max_terms: int) -> list[Term]:
    """Return the words and stems that are far more frequent in toxic documents than in clean ones.

    Near-duplicates of one toxic document make all its rare words appear predictive. To limit this,
    each document votes only for its few highest-scoring terms, and a term needs several votes.
    """
    doc_words = materialize(
        explode_texts(sample, _extract_distinct_words, "word string")
    )
    count_exprs = [
        F.sum("toxic").alias("in_toxic"),
        F.sum(1 - col("toxic")).alias("in_clean"),
    ]
    toxic_total, clean_total = doc_words.agg(*count_exprs).first()
    if not toxic_total or not clean_total:
        return []

    stems = (
        f"IF(length(word) >= {n}, left(word, {n}) || '*', NULL)" for n in _STEM_LENGTHS
    )
    term = expr(f"explode(array(word, {', '.join(stems)})) AS term")
    candidates = (
        materialize(doc_words.groupBy("word").agg(*count_exprs))
        .select("*", term)
        .dropna()
    )
    toxic_rate = "in_toxic / (in_toxic + in_clean)"
    base_rate = f"{toxic_total / (toxic_total + clean_total)}D"
    log_likelihood_ratio = (
        f"in_toxic * ln({toxic_rate} / {base_rate})"
        f" + IF(in_clean > 0, in_clean * ln((1 - {toxic_rate}) / (1 - {base_rate})), 0)"
    )
    significant_terms = (
        candidates.groupBy("term")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .filter(
            f"in_toxic / {toxic_total} >= {_MIN_RATE_RATIO} * (in_clean + 0.5D) / {clean_total}"
        )
        .selectExpr("term", f"{log_likelihood_ratio} AS likelihood")
        .filter(f"likelihood >= {_MIN_LOG_LIKELIHOOD}")
    )
    # Break ties in favour of the most specific term to reduce false positives.
    ranking_key = "struct(likelihood, NOT endswith(term, '*'), length(term))"
    best_terms = (
        candidates.join(significant_terms, "term")
        .groupBy("word")
        .agg(
            expr(f"max_by(term, {ranking_key}) AS term"),
            F.max("likelihood").alias("likelihood"),
        )
    )
    doc_window = Window.partitionBy("document").orderBy(desc("likelihood"), "term")
    selected_terms = (
        skew_join(doc_words.filter("toxic = 1"), best_terms, "word", "inner")
        .select("document", "term", "likelihood")
        .distinct()
        .withColumn("place", row_number().over(doc_window))
        .filter(f"place <= {_VOTES_PER_DOCUMENT}")
        .groupBy("term")
        .count()
        .filter(f"count >= {_MIN_VOTES}")
        .orderBy(desc("count"), "term")
        .limit(max_terms)
    )
    return [
        Term(row.term.removesuffix("*"), row.term.endswith("*"))
        for row in selected_terms.collect()
    ]


def _extract_distinct_words(texts: pa.Array) -> tuple[np.ndarray, Columns]:
    words = Words(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
    vocabulary, codes = words.vocabulary()
    pairs = np.sort(words.text_of(np.arange(len(words))) << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, {"word": vocabulary.take(pairs & 0xFFFFFFFF)}


def _fit_logistic_regression(df: DataFrame) -> Sequence[float]:
    """Fit a logistic regression with Newton's method, L2-regularized towards the prior."""
    table = df.filter("n_words > 0").select("evidence", "n_words", "toxic").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    evidence, n_words, labels = (column.to_numpy() for column in table.columns)
    if len(set(labels)) < 2:
        return _PRIOR_CURVE
    features = np.stack(
        [np.ones(len(labels)), np.log1p(evidence), np.log1p(n_words)], axis=1
    )
    p_label_given_toxic = np.where(labels, 1 - _LABEL_NOISE, _LABEL_NOISE)

    def predict(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's probability of being toxic and the likelihood of its label."""
        p_toxic = np.exp(-np.logaddexp(0, -features @ coefs))
        return p_toxic, p_toxic * p_label_given_toxic + (1 - p_toxic) * (
            1 - p_label_given_toxic
        )

    def loss(coefs: np.ndarray) -> float:
        return ((coefs - _PRIOR_CURVE) ** 2).sum() / 2 - np.log(predict(coefs)[1]).sum()

    coefs = np.array(_PRIOR_CURVE)
    for _ in range(50):
        p_toxic, likelihood = predict(coefs)
        gradient = (
            features.T @ (p_toxic - p_toxic * p_label_given_toxic / likelihood)
            + coefs
            - _PRIOR_CURVE
        )
        hessian = features.T * (p_toxic * (1 - p_toxic)) @ features + np.eye(len(coefs))
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 4**exponent for exponent in range(6)), key=loss)
    return coefs.tolist()

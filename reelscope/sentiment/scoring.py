"""Rule-based sentiment scores in [-1, 1].

Implements the rules from Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment
Analysis of Social Media Text" (ICWSM 2014). Each score is a single expression over arrays of a
comment's tokens and their dictionary entries, so scoring takes one scan and no shuffle. A join is
used only when the dictionary is too large to embed in the query plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    forall,
    get,
    least,
    lit,
    lower,
    map_from_arrays,
    rint,
    signum,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from reelscope.functions.binding import bind
from reelscope.functions.text import comment_tokens, count_char, is_capitals
from reelscope.operators.words import WordTable

# Published VADER constants.
BOOSTER_INCREMENT = 0.293
ALL_CAPS_GAIN = 0.733
NEGATION_FACTOR = -0.74
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEVER_SO_BY_DISTANCE = {2: 1.5, 3: 1.25}
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_GAIN, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_GAIN, MANY_QUESTIONS_GAIN = 0.18, 0.96
NORMALIZATION_ALPHA = 15

# Scores have four decimal places.
SCORE_SCALE = 10_000
_ZERO_TOLERANCE = 1e-9


def score_units(score: Column | None = None) -> Column:
    """Convert a score to integer ten-thousandths, so sums are exact and order-independent."""
    score = col("sentiment_score") if score is None else score
    return rint(score * SCORE_SCALE).cast("bigint")


def mean_score(total_units: Column, count: Column) -> Column:
    """Return the mean of ``count`` scores whose ``score_units`` sum to ``total_units``."""
    return total_units / (count * float(SCORE_SCALE))


def _punctuation_gain(text_col: str) -> Column:
    exclamation_count = least(count_char(text_col, "!"), lit(MAX_EXCLAMATIONS))
    question_count = count_char(text_col, "?")
    question_gain = (
        when(question_count < 2, 0.0)
        .when(question_count <= 3, question_count * QUESTION_GAIN)
        .otherwise(MANY_QUESTIONS_GAIN)
    )
    return exclamation_count * EXCLAMATION_GAIN + question_gain


def _amplify_valence(valence: Column, gain: Column | float) -> Column:
    return valence + signum(valence) * gain


def _lookup_by_distance(weights: dict[int, float], distance: Column) -> Column:
    return map_from_arrays(lit(list(weights)), lit(list(weights.values())))[distance]


def _build_ngrams(tokens: Column, full_rules: bool) -> Column:
    """Build lookup keys: unigrams, then bigrams and trigrams for idioms if ``full_rules``."""

    def append_ngrams(words: Column) -> Column:
        def ngrams(length: int) -> Column:
            def ngram_at(_: Column, pos: Column) -> Column:
                ngram = array_join(F.slice(words, pos + 1, length), " ")
                return when(pos + length <= size(words), ngram)

            return transform(words, ngram_at)

        return concat(words, ngrams(2), ngrams(3))

    words = transform(tokens, lambda token: lower(token))
    return bind(words, append_ngrams) if full_rules else words


@dataclass(frozen=True)
class _CommentRules:
    """VADER rules as expressions over one comment's tokens, n-grams and dictionary entries."""

    tokens: Column
    phrases: Column
    entries: Column
    mixed_case: Column
    full_rules: bool

    def value(self, pos: Column) -> Column:
        """Return the valence at ``pos`` before ``but`` weighting, or null if the token has none."""
        entry = get(self.entries, pos)
        adjusted_valence = aggregate(
            lit(list(BOOST_BY_DISTANCE)),
            _amplify_valence(entry["valence"], self._shout_gain(pos)),
            lambda acc, distance: self._modified(acc, pos - distance, distance),
            lambda acc: self._hedged(acc, pos) if self.full_rules else acc,
        )
        valence = when(
            entry["valence"].isNotNull() & entry["boost"].isNull(), adjusted_valence
        )
        return self._or_idiom(valence, pos) if self.full_rules else valence

    def _word(self, pos: Column) -> Column:
        return when(pos < size(self.tokens), get(self.phrases, pos))

    def _shout_gain(self, pos: Column) -> Column:
        """Return the all-caps emphasis gain, which applies only in mixed-case comments."""
        is_emphasized = self.mixed_case & is_capitals(get(self.tokens, pos))
        return when(is_emphasized, ALL_CAPS_GAIN).otherwise(0.0)

    def _modified(
        self, valence: Column, modifier_pos: Column, distance: Column
    ) -> Column:
        """Apply a preceding booster or negation, unless that token has its own valence."""
        word = self._word(modifier_pos)
        modifier = get(self.entries, modifier_pos)
        weight = _lookup_by_distance(BOOST_BY_DISTANCE, distance)
        boost = coalesce(
            (modifier["boost"] + self._shout_gain(modifier_pos)) * weight, lit(0.0)
        )
        factor = when(
            modifier["negates"] | word.contains("n't"), NEGATION_FACTOR
        ).otherwise(1.0)
        if self.full_rules:
            is_never_so = (word == "never") & self._word(modifier_pos + 1).isin(
                "so", "this"
            )
            emphasis = when(
                is_never_so, _lookup_by_distance(NEVER_SO_BY_DISTANCE, distance)
            )
            factor = coalesce(emphasis, factor)
        can_modify = modifier["valence"].isNull()
        return when(can_modify, _amplify_valence(valence, boost) * factor).otherwise(
            valence
        )

    def _hedged(self, valence: Column, pos: Column) -> Column:
        """Dampen the valence after ``kind of`` and negate it after ``least``.

        ``kind of`` itself scores zero. ``at least`` and ``very least`` do not negate.
        """
        next_word, word, prev1, prev2, prev3 = (
            self._word(pos - lag) for lag in range(-1, 4)
        )
        is_hedge = (word == "kind") & (next_word == "of")
        follows_hedge = ((prev2 == "kind") & (prev1 == "of")) | (
            (prev3 == "kind") & (prev2 == "of")
        )
        damped = (
            when(is_hedge, 0.0)
            .when(follows_hedge, _amplify_valence(valence, -BOOSTER_INCREMENT))
            .otherwise(valence)
        )
        is_negated = (prev1 == "least") & (prev2.isNull() | ~prev2.isin("at", "very"))
        return damped * when(is_negated, NEGATION_FACTOR).otherwise(1.0)

    def _or_idiom(self, valence: Column, pos: Column) -> Column:
        """Assign an idiom's valence to its first token and zero to its remaining tokens."""

        def lookup_idiom(length: int, offset: int) -> Column:
            entry = get(self.entries, (length - 1) * size(self.tokens) + pos - offset)
            return when(pos >= offset, entry["idiom_valence"])

        continues_idiom = coalesce(
            lookup_idiom(3, 1), lookup_idiom(3, 2), lookup_idiom(2, 1)
        ).isNotNull()
        return when(continues_idiom, 0.0).otherwise(
            coalesce(lookup_idiom(3, 0), lookup_idiom(2, 0), valence)
        )


def _normalise_score(total: Column) -> Column:
    score = bind(
        _amplify_valence(total, _punctuation_gain("comment")),
        lambda s: s / sqrt(s * s + NORMALIZATION_ALPHA),
    )
    return (
        when(F.abs(total) > _ZERO_TOLERANCE, score_units(score)).otherwise(0)
        / SCORE_SCALE
    )


def _score_tokens(
    tokens: Column, ngrams: Column, entries: Column, full_rules: bool
) -> Column:
    def aggregate_valences(context: Column) -> Column:
        rules = _CommentRules(
            tokens, ngrams, context["entries"], context["mixed_case"], full_rules
        )

        def apply_but_weight(_: Column, pos: Column) -> Column:
            but_pos = context["but_at"]
            weight = when((but_pos < 0) | (pos == but_pos), 1.0).when(
                pos < but_pos, BEFORE_BUT
            )
            return coalesce(rules.value(pos) * weight.otherwise(AFTER_BUT), lit(0.0))

        valences = transform(tokens, apply_but_weight)
        return aggregate(valences, lit(0.0), lambda acc, x: acc + x, _normalise_score)

    is_mixed_case = (~forall(tokens, is_capitals)).alias("mixed_case")
    but_pos = (array_position(ngrams, "but") - 1).alias("but_at")
    return bind(
        struct(entries.alias("entries"), is_mixed_case, but_pos), aggregate_valences
    )


def _score(lookup_entries: Callable[[Column], Column], full_rules: bool) -> Column:
    def score_comment(tokens: Column) -> Column:
        return bind(
            _build_ngrams(tokens, full_rules),
            lambda ngrams: _score_tokens(
                tokens, ngrams, lookup_entries(ngrams), full_rules
            ),
        )

    return coalesce(bind(comment_tokens("comment"), score_comment), lit(0.0))


def with_scores(
    comments: DataFrame, dictionary: WordTable, full_rules: bool = False
) -> DataFrame:
    """Compute ``sentiment_score`` from ``comment``, leaving all other columns unchanged.

    ``full_rules`` adds idioms and the phrases ``never so``, ``least`` and ``kind of``. A dictionary
    too large for the query plan requires a join on ``comment_seq``, which must be unique.
    """
    if dictionary.fits_in_plan:
        return comments.withColumn(
            "sentiment_score", _score(dictionary.entries_of, full_rules)
        )
    ngrams = _build_ngrams(comment_tokens("comment"), full_rules)
    joined_df = dictionary.join_entries(comments, "comment_seq", ngrams, "_entries")
    score = _score(lambda _: col("_entries"), full_rules)
    return joined_df.withColumn("sentiment_score", score).drop("_entries")


def comment_scores(
    comments: DataFrame,
    dictionary: WordTable,
    keep: Sequence[str] = (),
    full_rules: bool = False,
) -> DataFrame:
    """Score comments and select ``comment_seq``, the ``keep`` columns and ``sentiment_score``."""
    scored_df = with_scores(comments, dictionary, full_rules)
    return scored_df.select("comment_seq", *keep, "sentiment_score")

"""Test each sentiment scoring rule on a synthetic comment against a hand-computed valence sum."""

import math

from reelscope.cli import main
from reelscope.operators import skew, words
from reelscope.operators.small import create_small_frame
from reelscope.sentiment.lexicon import read_dictionary
from reelscope.sentiment.queries import score_comments_full_rules
from reelscope.sentiment.scoring import comment_scores
from reelscope.sources.tables import read_table
from tests.compare import rows

BASIC_VALENCE_SUMS = {
    None: 0,
    "": 0,
    "this is new!!": 0,
    "good": 2,
    "not good": 2 * -0.74,
    "isn't a good": 2 * -0.74,
    "not one two good": 2 * -0.74,
    "not one two three good": 2,
    "very good": 2.293,
    "barely that bad": -2.5 + 0.293 * 0.95,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "VERY good": 2 + 0.293 + 0.733,
    "this is GREAT": 3.733,
    "THIS IS GREAT": 3,
    "GREAT 10/10": 3.733,
    "super good": 2,
    "nope good": -1.4 + 2,
    "can't good": -0.5 + 2,
    "nice but bad but good": 0.75 - 3.75 + 3,
    "nice butter": 1.5,
    "good!!!!!!": 2 + 4 * 0.292,
    "bad?": -2.5,
    "bad???": -2.5 - 3 * 0.18,
    "bad????": -2.5 - 0.96,
    "(good) :)": 4,
    "nice été bad!": 0,
}
FULL_VALENCE_SUMS = {
    "bad the salon": 2.5,
    "good, yeah right!": 0,
    "oh Yeah Right": -2,
    "bad the barber": -2.5,
    "never so good": 2.293 * 1.5,
    "never this one good": 2 * 1.25,
    "least good": 2 * -0.74,
    "at least good": 2,
    "kind of good": 2 - 0.293,
    "kind people": 1.7,
}


def score_comments(spark, data_dir, comments, **options):
    df = create_small_frame(
        spark, enumerate(comments), "comment_seq bigint, comment string"
    )
    scored = comment_scores(df, read_dictionary(spark, data_dir), **options)
    return {
        comment: score
        for comment, (_, score) in zip(comments, rows(scored), strict=True)
    }


def normalise_valence_sums(sums):
    return {comment: round(s / math.sqrt(s * s + 15), 4) for comment, s in sums.items()}


def test_basic_rules(spark, awkward_dir):
    assert score_comments(
        spark, awkward_dir, BASIC_VALENCE_SUMS
    ) == normalise_valence_sums(BASIC_VALENCE_SUMS)


def test_full_rules(spark, awkward_dir):
    sums = BASIC_VALENCE_SUMS | FULL_VALENCE_SUMS
    assert score_comments(
        spark, awkward_dir, sums, full_rules=True
    ) == normalise_valence_sums(sums)


def test_full_rules_only_affect_comments_with_trigger_phrases(spark, sample_dir):
    comments = read_table(spark, sample_dir, "comments_raw")
    dictionary = read_dictionary(spark, sample_dir)
    basic_rows = rows(comment_scores(comments, dictionary, ["comment"]))
    full_rows = rows(comment_scores(comments, dictionary, ["comment"], full_rules=True))
    idioms = read_table(spark, sample_dir, "sentiment_modifiers").filter(
        "kind = 'idiom'"
    )
    phrases = [idiom.split() for (idiom,) in rows(idioms, "token")]
    phrases += [["never"], ["least"], ["kind", "of"]]
    changed = [
        full for basic, full in zip(basic_rows, full_rows, strict=True) if basic != full
    ]
    assert changed
    query_rows = rows(
        score_comments_full_rules(spark, sample_dir), "comment_seq", "sentiment_score"
    )
    assert query_rows == [(comment_seq, score) for comment_seq, _, score in full_rows]
    for _, comment, score in changed:
        assert -1 <= score <= 1
        assert any(
            all(word in comment.lower() for word in phrase) for phrase in phrases
        )


def test_long_comment_is_scored_without_truncation(spark, awkward_dir):
    neutral_text = "good " * 5 + "bad " * 4
    sums = {"good but " + neutral_text * 20_000: 1.0}
    sums["word " * 200_000 + "not good"] = 2 * -0.74
    assert score_comments(spark, awkward_dir, sums) == normalise_valence_sums(sums)


def test_dictionary_too_large_to_broadcast_gives_same_scores(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_PIECE_ROWS", 2)
    monkeypatch.setattr(words, "CONSTANT_BYTES", 0)
    assert score_comments(
        spark, awkward_dir, BASIC_VALENCE_SUMS
    ) == normalise_valence_sums(BASIC_VALENCE_SUMS)
    assert score_comments(
        spark, awkward_dir, FULL_VALENCE_SUMS, full_rules=True
    ) == normalise_valence_sums(FULL_VALENCE_SUMS)


def test_load_words_builds_tables_from_lexicon_file(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text(
        'fine\t1.0\t0.5\t[1, 1]\n:"(\t-2\n\nfine\t1.5\r\n'
    )
    main(f"load-words --input {tmp_path}/lexicon.txt --words {tmp_path}".split())
    sums = {"really fine": 1.793, "seldom fine": 1.5 * -0.74, ':"(': -2, "the bomb": 3}
    assert score_comments(
        spark, str(tmp_path), sums, full_rules=True
    ) == normalise_valence_sums(sums)
    assert ("the",) in rows(read_table(spark, str(tmp_path), "stop_words"))

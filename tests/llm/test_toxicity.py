"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic."""

import random

import pytest

from reelscope.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from reelscope.operators.small import create_small_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "loser", "moron", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l o s e r": "loser",
    "M.O.R.O.N": "moron",
    "f00000l": "fool",
    "stuuuuupiiiid": "stupid",
    "l-0-5-3-r": "loser",
    "id_iot": "idiot",
    "!d!0t": "idiot",
    "mmoorroonn": "moron",
    "stuupid": "stupid",
    "f - o - o - l": "fool",
    "lo\u200bser": "loser",
    "l o o o s e r": "loser",
    "m0o0ron": "moron",
    "s t u p ! d": "stupid",
    "l 0 0 o s 3 r": "loser",
    "bu11ds": "builds",
    "st*pid": "stupid",
    "m\u043er\u03bfn": "moron",
    "\uff26\uff4f\u24de\U0001d425": "fool",
}


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    parts = (
        f"{generate_text(seed * 9 + n, 25)} river {rng.choice(insults)}"
        for n in range(3)
    )
    return " river ".join(parts)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with many near-duplicates of one toxic text.

    The rare benign words in those duplicates must not be learned as toxicity markers.
    """
    labelled = [
        (generate_toxic_text(n), 1) if n % 6 == 0 else (generate_text(-n, 80 + n), 0)
        for n in range(300)
    ]
    labelled += [
        (f"{generate_toxic_text(999)} xylophone quokka zeppelin {n}", 1)
        for n in range(60)
    ]
    input_rows = [(doc_id, *example) for doc_id, example in enumerate(labelled)]
    docs = create_small_frame(
        spark, input_rows, "doc_id long, text string, label int"
    ).coalesce(2)
    return ToxicityModel.fit(
        add_conflicting_columns(docs, "label", "features", "family"), docs
    )


def test_decoder_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain = [
        "the mp3 of 1984, at 5 o'clock!",
        "a quiet-morning walk... 1 2 3",
        "wow!! 中文 ok",
        "",
    ]
    plain += ["хорошо ! the value*number", "a ! river"]
    texts = (
        [f"The {obfuscated}, river!" for obfuscated in OBFUSCATED_INSULTS]
        + plain
        + [None]
    )
    expected = (
        [f"the {word}, river!" for word in OBFUSCATED_INSULTS.values()] + plain + [""]
    )
    restored = model.markers.decoder.with_restored(documents(spark, texts))
    assert column(restored, "restored") == expected


def test_long_obfuscated_spans_are_fully_decoded(spark, model):
    docs = documents(spark, ["l0ser." * 5000 + "1d10t", "f" + "o" * 500_000 + "l"])
    concatenated, elongated = column(
        model.markers.decoder.with_restored(docs), "restored"
    )
    assert (
        concatenated.count("loser") == 5000
        and concatenated.endswith("idiot")
        and elongated == "fool"
    )


def test_unseen_texts_are_scored_after_deobfuscation(spark, model):
    toxic = [
        generate_toxic_text(n, insults)
        for n in range(500, 520)
        for insults in (INSULTS, list(OBFUSCATED_INSULTS))
    ]
    toxic.append(f"{generate_text(1, 150_000)} idiot moron loser")
    non_toxic = [generate_text(n, 100) for n in range(9000, 9020)]
    non_toxic += [
        generate_text(2, 150_000),
        "xylophone quokka zeppelin",
        *EDGE_CASE_TEXTS,
    ]
    docs = add_conflicting_columns(
        documents(spark, toxic + non_toxic), "score", "_result"
    )
    scores = column(model.score(docs), "score")
    assert (
        min(scores[: len(toxic)])
        >= TOXICITY_THRESHOLD
        > 0.1
        > max(scores[len(toxic) :])
    )
    assert len(set(scores[-len(EDGE_CASE_TEXTS) :])) == 1


def test_flags_nothing_as_toxic_without_labels(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, generate_toxic_text(1)])
    untrained_model = ToxicityModel.fit(
        docs, create_small_frame(spark, [], "doc_id long, label int")
    )
    assert set(column(untrained_model.score(docs), "score")) == {0.5}

"""Tests for fitted features, vocabularies and encodings, using synthetic videos."""

from reelscope.analysis.queries import approx_frequent_comment_terms
from reelscope.cli import main
from reelscope.features import queries
from reelscope.features.derived import read_stop_words
from reelscope.features.model_table import FittedFeatures
from reelscope.features.vocabulary import tag_column_names
from reelscope.operators.small import create_small_frame
from reelscope.sources.schemas import CLEAN_VIDEO
from tests.awkward import START, write_data_folder
from tests.compare import rows


def videos(spark, *video_specs):
    records = [
        (
            f"v{i}",
            title,
            "channel",
            f"2024-01-01T{hour:02}:00:00Z",
            views,
            3,
            1,
            0.0,
            "",
        )
        for i, (title, hour, views) in enumerate(video_specs)
    ]
    return create_small_frame(spark, records, CLEAN_VIDEO)


def test_tag_column_names_do_not_collide():
    names = tag_column_names(["shorts__3", "shorts", "Shorts", "NUM", "num"])
    assert names == [
        "tag_shorts__3",
        "tag_shorts",
        "tag_Shorts__3__3",
        "tag_NUM__4",
        "tag_num__5",
    ]


def test_reloaded_features_handle_unseen_values(spark, awkward_dir, tmp_path):
    train_df = videos(spark, ("the cat #a", 7, 10), ("dog cat #b", 19, 50))
    fitted = FittedFeatures.fit(train_df, read_stop_words(spark, awkward_dir))
    fitted.save(spark, str(tmp_path))
    loaded = FittedFeatures.load(spark, str(tmp_path))
    assert loaded == fitted
    assert (loaded.tags, loaded.keywords) == (["a", "b"], ["cat", "dog"])

    row = loaded.transform(videos(spark, ("Dog dog bird #b #new #b", 3, 90))).first()
    assert (row.views, row.likes, row.tag_num) == (2.0, 0.0, 2.0)
    assert (row.tag_flags, row.term_counts) == ([0, 1], [0, 2])
    assert (row.time_period_enc, row.duration_segment_enc) == (None, None)


def stored_video(seq, title="a title", channel="a channel"):
    return seq, f"v{seq}", title, channel, None, 9, 1, 1


def test_channel_names_are_encoded_without_normalization(spark, tmp_path):
    names = ["b", None, "", "B", "b ", "b", "é"]
    archive = [
        (*stored_video(i, channel=name), 0.0, "") for i, name in enumerate(names)
    ]
    encoded_df = queries.encode_channels(
        spark, write_data_folder(tmp_path, {"video_archive": archive})
    )
    expected = [(2, 2), (None, None), (0, 1), (1, 1), (3, 1), (2, 2), (4, 1)]
    assert [row[2:] for row in rows(encoded_df)] == expected


def test_combining_mark_from_lowercasing_splits_terms_but_not_keywords(spark, tmp_path):
    video = stored_video(1, "İstanbul İyi")
    tables = {"videos_raw": [video], "video_archive": [(*video, 0.0, "")]}
    data_dir = write_data_folder(
        tmp_path, tables | {"comments_raw": [(1, "v", video[2], 0.0, START)]}
    )
    unsplit_terms = [("i\u0307stanbul",), ("i\u0307yi",)]
    assert rows(queries.keyword_counts(spark, data_dir), "term") == unsplit_terms
    assert rows(approx_frequent_comment_terms(spark, data_dir), "term") == unsplit_terms
    assert rows(queries.term_frequencies(spark, data_dir), "term") == [
        ("stanbul",),
        ("yi",),
    ]
    assert queries.title_text_features(spark, data_dir).first().terms == [
        "stanbul",
        "yi",
    ]


def test_stop_word_file_overrides_default_stop_words(spark, tmp_path):
    def fit_keywords(option=""):
        main(
            f"load-words --input {tmp_path}/lexicon.txt --words {tmp_path} {option}".split()
        )
        videos_df = videos(spark, ("the null cat", 7, 10))
        return FittedFeatures.fit(
            videos_df, read_stop_words(spark, str(tmp_path))
        ).keywords

    (tmp_path / "lexicon.txt").write_text("fine\t1\n")
    (tmp_path / "stop.txt").write_text(" cat \n\nnull\tnot a missing value\ncat\n")
    assert fit_keywords() == ["cat", "null"]
    assert fit_keywords(f"--stop-words {tmp_path}/stop.txt") == ["the"]

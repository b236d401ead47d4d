"""Tests for trimming, number parsing, tokenization and validation. All edge cases are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from forumlex import Tokenizer, kept_comments, rejected_comments, valid_comments
from forumlex.functions.numbers import parse_double, parse_int
from forumlex.functions.text import trim
from forumlex.functions.tokenizer import STOP_WORDS
from forumlex.operators.cleaning import with_tokens_except
from tests.support import assert_same_rows, raw_frame, collect_rows


def assert_maps(spark, column_fn, expected: dict):
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_same_rows(
        texts_df.select("text", column_fn(F.col("text"))), expected.items()
    )


def test_trim_removes_control_characters_but_keeps_non_breaking_spaces(spark):
    expected = {
        "\t x\n": "x",
        "\x0bx\x00": "x",
        "\xa0x ": "\xa0x",
        "é": "é",
        "a b": "a b",
    }
    assert_maps(spark, trim, {**expected, " \r\n": "", "": "", None: None})


def test_parse_int_accepts_only_plain_32_bit_integers(spark):
    valid = {
        "2015": 2015,
        "+2015": 2015,
        "02015": 2015,
        "-1": -1,
        "-2147483648": -(2**31),
    }
    invalid = [
        " 2015",
        "2015 ",
        "2015\n",
        "2015.0",
        "2015L",
        "2147483648",
        "٢٠١٥",
        "+",
        "",
        None,
    ]
    assert_maps(spark, parse_int, valid | dict.fromkeys(invalid))


def test_parse_double_accepts_only_floating_point_literals(spark):
    finite = {
        "1": 1.0,
        "\t1.5 ": 1.5,
        "1d": 1.0,
        "1.F": 1.0,
        "-.5": -0.5,
        "1e3": 1e3,
        "0x1p3": 8.0,
    }
    non_finite = {
        "NaN": math.nan,
        "-NaN": math.nan,
        "+Infinity": math.inf,
        "-1e999": -math.inf,
    }
    invalid = [
        "nan",
        "inf",
        "-infinity",
        "NaNd",
        "1,000",
        "0x10",
        "1e",
        ".",
        "1 1",
        "",
        None,
    ]
    assert_maps(spark, parse_double, finite | non_finite | dict.fromkeys(invalid))


def test_tokenizer_applies_url_length_and_stop_word_filters(spark):
    expected = {
        "Hello, HELLO world!": ["hello", "hello", "world"],
        "before HTTPS://A.b/abcdef after": ["before", "after"],
        "prefixhttpfoo barrel": ["prefix", "barrel"],
        "xhttp stays": ["xhttp", "stays"],
        "httpx\xa0hidden\x0bshown": ["shown"],
        "wouldn't under_score naïvely12345apart": ["wouldn", "under", "score", "apart"],
        "TAKSİM": ["taksi"],
        "because these are tiny": [],
        None: None,
    }
    assert_maps(spark, Tokenizer().tokens, expected)


@pytest.mark.parametrize("min_length", [1, 3, 5])
def test_tokenizer_matches_python_reference_on_random_text(spark, min_length):
    def reference_tokenize(text: str) -> list[str]:
        segments = [
            re.sub("(?s)http.+", "", segment)
            for segment in re.split("[\t-\r ]", text.lower())
        ]
        words = re.findall("[a-z]+", " ".join(segments))
        return [
            word for word in words if len(word) >= min_length and word not in STOP_WORDS
        ]

    rng = random.Random(min_length)
    fragments = [
        *"ab Zé İK_'1\n\x0b\x1c\x85\xa0 ",
        "http",
        "HTTP",
        "about",
        "the",
        "words",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1000)]
    tokenizer = Tokenizer(min_length).also_stopping(["not a (token"])
    assert_maps(
        spark, tokenizer.tokens, {text: reference_tokenize(text) for text in texts}
    )
    assert_maps(
        spark,
        tokenizer.has_token,
        {text: bool(reference_tokenize(text)) for text in texts},
    )


def test_tokenizer_supports_empty_stop_word_set(spark):
    tokenizer = Tokenizer(stop_words=frozenset())
    assert_maps(spark, tokenizer.tokens, {"about it": ["about"], "it": []})
    assert_maps(spark, tokenizer.has_token, {"about it": True, "it": False})


def test_tokenizer_does_not_truncate_long_text(spark):
    body = "filler " * 200_000 + "finale"
    (comment,) = kept_comments(
        raw_frame(spark, [("garden", body, "1", "2020")])
    ).collect()
    assert (len(comment.tokens), comment.tokens[-1]) == (200_001, "finale")


def test_tokenizer_requires_positive_min_length():
    with pytest.raises(ValueError, match="min_length"):
        Tokenizer(0)


def test_rows_are_kept_or_rejected_with_first_failed_rule(spark):
    rejected_rows = [
        (" ", None, "x", "x", "no_subreddit"),
        ("garden", "\n", "x", "x", "no_body"),
        ("garden", " [removed] ", "x", "x", "tombstone"),
        ("garden", "roses", None, "x", "bad_score"),
        ("garden", "so", "1", " 2020", "bad_year"),
        ("garden", "[Deleted]", "1", "2020", "no_tokens"),
    ]
    raw_df = raw_frame(
        spark,
        [(" Garden\t", " Roses ", "3e1", "+2020"), *(r[:4] for r in rejected_rows)],
    )
    assert_same_rows(rejected_comments(raw_df), rejected_rows)
    assert collect_rows(kept_comments(raw_df)) == [
        ("Garden", "Roses", 30.0, 2020, ["roses"])
    ]
    assert {row.body for row in valid_comments(raw_df).collect()} == {
        "Roses",
        "[Deleted]",
    }


@pytest.mark.parametrize("max_inline", [0, 10])
def test_removes_extra_stop_words_inline_and_via_join(spark, max_inline):
    rows = [
        ("tulip roses aster tulip",),
        ("tulip roses aster tulip",),
        ("roses",),
        (None,),
    ]
    texts_df = spark.createDataFrame(rows, "body string")
    stop_words_df = spark.createDataFrame([("roses",), ("unused",)], "word string")
    tokenized_df = with_tokens_except(
        texts_df, "body", stop_words_df, max_inline=max_inline
    )
    assert [row.tokens for row in tokenized_df.collect()] == [
        ["tulip", "aster", "tulip"]
    ] * 2

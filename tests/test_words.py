import pytest

from tallymill.operators import words
from tallymill.operators.vocabulary import normalize_word_counts
from tests.support import assert_rows

TEXTS = [
    "Lorem ipsum dolor sit amet",
    "  lorem\tipsum  ipsum,",
    "",
    None,
    "sit\r\namet\fsit",
    'ipsum "amet" Lorem,ipsum,dolor',
]
COUNTS = {
    '"amet"': 1,
    "Lorem": 1,
    "Lorem,ipsum,dolor": 1,
    "amet": 2,
    "dolor": 1,
    "ipsum": 3,
    "ipsum,": 1,
    "lorem": 1,
    "sit": 3,
}


@pytest.fixture
def lines(frame):
    return frame([(text,) for text in TEXTS], "line_text string")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (" a\tb\r\nc\fd  ", ["a", "b", "c", "d"]),
        ("v\x0bw x\xa0y", ["v\x0bw", "x\xa0y"]),
        ("A a, a", ["A", "a,", "a"]),
        (" \t", []),
        (None, []),
    ],
)
def test_tokenize_splits_on_only_five_whitespace_delimiters(frame, text, expected):
    tokens_df = words.tokenize(frame([(text,)], "line_text string"), position="word_no")
    assert_rows(tokens_df, enumerate(expected, start=1))


@pytest.mark.parametrize("partitions", [1, 5])
def test_counts_do_not_depend_on_partitioning(lines, partitions):
    assert_rows(words.word_count(lines.repartition(partitions)), COUNTS.items())


def test_all_stop_word_formats_remove_only_exact_matches(frame, lines):
    stop_list = ["Lorem", "ipsum", "dolor", "ipsum", None, " sit"]
    stop_words_df = frame([(entry,) for entry in stop_list], "word string")
    expected = [(word, n) for word, n in COUNTS.items() if word not in stop_list]
    for stop_words in (
        "Lorem,ipsum,dolor",
        ",Lorem ,\tipsum\ndolor,,",
        stop_list,
        stop_words_df,
    ):
        assert_rows(words.word_count(lines, stop_words=stop_words), expected)


def test_most_frequent_word_breaks_ties_lexicographically(lines):
    assert_rows(words.most_frequent_word(words.word_count(lines)), [("ipsum", 3)])
    assert_rows(
        words.most_frequent_word(words.word_count(lines, stop_words="ipsum")),
        [("sit", 3)],
    )


def test_normalization_preserves_symbols_and_inner_punctuation(frame):
    raw_counts = [
        ("A", 2),
        ("a", 2),
        ("(a),", 1),
        ("«It's»", 1),
        ("$5+", 1),
        ("…", 9),
        ("ΟΔΟΣ", 1),
    ]
    assert_rows(
        normalize_word_counts(frame(raw_counts, "word string, n bigint")),
        [
            ("a", 5, 3, "A"),
            ("it's", 1, 1, "«It's»"),
            ("$5+", 1, 1, "$5+"),
            ("οδος", 1, 1, "ΟΔΟΣ"),
        ],
    )


def test_long_word_is_not_truncated(frame):
    word = "a" + "-" * 300_000 + "b"
    counts_df = words.word_count(frame([(f"({word})",)], "line_text string"))
    assert_rows(normalize_word_counts(counts_df), [(word, 1, 1, f"({word})")])

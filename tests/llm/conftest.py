import pytest

#: Rows made up for the tests: nulls, blanks, repeated rows, odd characters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "two  words\n", "Ünï cödé text here 　 x", "don't we'll 'save' 12345 x\n\n y \r\n z",
    "\x1c\x1d mixed \x85 controls", "日本語のテキスト 123 émojis 🎉🎉", "a" * 3000, "no spaces" * 400, "The same line\n" * 30,
    "🎉!! don't' x'! é?! ½.. a's' (b) 3,14… ñ¿?",
]


@pytest.fixture
def odd_docs(spark):
    """Documents with odd texts, a repeated row, a null id, repeated ids and columns named like results."""
    rows = [(i, t, "src", 7, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "text without an id", None, 1, None), (3, "another text with id three", "src", 2, "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, kept string")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars long")
